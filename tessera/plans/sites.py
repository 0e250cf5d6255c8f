"""Weekly site review and root-cause review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import numeric as nm
from tessera.functions import text as tx
from tessera.functions import time as tm
from tessera.operators import columns, relational, reshape, stats
from tessera.session import work_path
from tessera.sources.report import publish, write_report
from tessera.sources.tables import Tables

SERIES_SITE = "FAC002"


def site_detail(raw: DataFrame) -> DataFrame:
    """Date split from its time and parsed, weekday named, measure coerced."""
    d, t = tx.split_first("date", " ")
    parsed = tm.parse_ymd(d)
    return raw.select("site", "group_1", "region", "target", "week_number", "week", parsed.alias("date"),
                      t.alias("time_text"), tm.day_name(parsed).alias("weekday"),
                      nm.to_number("metric_b_value").alias("metric_b_value"), "metric_b_last_year", "yoy_change")


def site_weekly_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail sheet of the weekly site review."""
    return site_detail(Tables(spark, root).site_weekly)


_NUM = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

SITE_WEEKLY_DETAIL_SQL = f"""
SELECT site, group_1, region, target, week_number, week,
       try_strptime(split_part(date, ' ', 1), '%Y-%m-%d')::DATE AS date,
       CASE WHEN strpos(date, ' ') > 0 THEN substr(date, strpos(date, ' ') + 1) END AS time_text,
       dayname(try_strptime(split_part(date, ' ', 1), '%Y-%m-%d')::DATE) AS weekday,
       CASE WHEN regexp_full_match(trim(metric_b_value, ' \t\n\r'), {_NUM})
            THEN CAST(trim(metric_b_value, ' \t\n\r') AS DOUBLE) END AS metric_b_value,
       metric_b_last_year, yoy_change
FROM site_weekly
"""


def week_totals(detail: DataFrame) -> DataFrame:
    d = detail.filter(F.col("metric_b_value").isNotNull() & F.col("week_number").isNotNull())
    return d.groupBy("site", "week_number").agg(F.sum("metric_b_value").alias("metric_b_total"))


def site_week_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed weekly measure per site and ISO week number (the long form of the pivot)."""
    return week_totals(site_weekly_detail(spark, root))


SITE_WEEK_TOTALS_SQL = f"""
SELECT site, week_number, SUM(metric_b_value) AS metric_b_total FROM ({SITE_WEEKLY_DETAIL_SQL})
WHERE metric_b_value IS NOT NULL AND week_number IS NOT NULL GROUP BY 1, 2
"""


def week_domain(detail: DataFrame) -> list[int]:
    """The week numbers present, ascending."""
    return [r[0] for r in detail.filter(F.col("week_number").isNotNull()).select("week_number").distinct()
            .orderBy("week_number").collect()]


def week_pivot(detail: DataFrame, weeks: list[int] | None = None) -> DataFrame:
    """Site-by-week wide table of the summed measure, week columns in numeric
    order (2 before 10), gaps filled with 0."""
    weeks = week_domain(detail) if weeks is None else weeks
    totals = week_totals(detail)
    return reshape.pivot_sum(totals, ["site"], "week_number", "metric_b_total", weeks, fill=0.0, prefix="week_")


def site_week_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Site-by-week wide table of the summed weekly measure."""
    return week_pivot(site_weekly_detail(spark, root))


def site_sums(detail: DataFrame) -> DataFrame:
    return detail.groupBy("site").agg(F.coalesce(F.sum("metric_b_value"), F.lit(0.0)).alias("total_metric_b"))


def site_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total of the weekly site measure per site over the whole table."""
    return site_sums(site_weekly_detail(spark, root))


SITE_TOTALS_SQL = f"""
SELECT site, COALESCE(SUM(metric_b_value), 0.0) AS total_metric_b FROM ({SITE_WEEKLY_DETAIL_SQL}) GROUP BY 1
"""


def site_week_series(spark: SparkSession, root: str, site: str = SERIES_SITE) -> DataFrame:
    """One site's week-over-week series of the summed measure."""
    d = site_weekly_detail(spark, root).filter(F.col("site") == site)
    return d.groupBy("week").agg(F.coalesce(F.sum("metric_b_value"), F.lit(0.0)).alias("metric_b_total"))


SITE_WEEK_SERIES_SQL = f"""
SELECT week, COALESCE(SUM(metric_b_value), 0.0) AS metric_b_total FROM ({SITE_WEEKLY_DETAIL_SQL})
WHERE site = 'FAC002' GROUP BY 1
"""


def site_week_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of the weekly measure per site and week label."""
    d = site_weekly_detail(spark, root)
    med = stats.exact_quantiles(d, "metric_b_value", [0.5], ["site", "week"], ["median_metric_b"]).drop("n")
    groups = d.select("site", "week").distinct()
    return relational.null_safe_join(groups, med, ["site", "week"], "left")


SITE_WEEK_MEDIAN_SQL = f"""
SELECT site, week, quantile_cont(metric_b_value, 0.5) AS median_metric_b FROM ({SITE_WEEKLY_DETAIL_SQL}) GROUP BY 1, 2
"""


def weekly_site_review(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole weekly site review: detail, site-by-week pivot and site totals
    written as one named set of tables; returns one row per written table."""
    detail = site_weekly_detail(spark, root)
    tables = {"dashboard": detail, "wide": week_pivot(detail), "total": site_sums(detail)}
    return publish(out or work_path(spark, "weekly_site_review"), tables)


# ---- review of a rate ---------------------------------------------------------

def site_rates(raw: DataFrame, rate: str = "yoy_change") -> DataFrame:
    """The mean rate per site, region and week, and over all rows of the site,
    each also as a percent label. Both means come from the same sums and
    counts, so the rows are read once and no label is ever averaged."""
    sums = raw.groupBy("site", "region", "week").agg(F.sum(rate).alias("_sum"), F.count(rate).alias("_n"))
    site = Window.partitionBy("site")
    means = sums.select("site", "region", "week", F.try_divide("_sum", "_n").alias("rate"),
                        F.try_divide(F.sum("_sum").over(site), F.sum("_n").over(site)).alias("site_rate"))
    return means.select("site", "region", "week", "rate", tx.percent_label("rate").alias("rate_label"),
                        "site_rate", tx.percent_label("site_rate").alias("site_rate_label"))


def rate_weeks(raw: DataFrame) -> list[str]:
    """The week labels present ('2025-W07') in calendar order, texts of another
    form last. They become columns, so there are as many as a table can have."""
    number = lambda i: F.regexp_extract("week", r"^(\d{4})-W(\d{1,2})$", i).try_cast("int").asc_nulls_last()
    weeks = raw.filter(F.col("week").isNotNull()).select("week").distinct()
    return [r[0] for r in weeks.orderBy(number(1), number(2), "week").collect()]


def site_rate_tables(raw: DataFrame, rate: str = "yoy_change") -> dict[str, DataFrame]:
    """The tables of the review: `detail` (one row per site, region and week),
    `wide` (one row per site, a labelled column per week, weeks without a rate
    left null) and `total` (the mean of each site)."""
    detail = site_rates(raw, rate)
    weekly = raw.groupBy("site", "week").agg(tx.percent_label(F.avg(rate)).alias("rate_label"))
    return {"detail": detail, "wide": columns.pivot_wide(weekly, ["site"], "week", "rate_label", rate_weeks(raw)),
            "total": detail.select("site", "site_rate", "site_rate_label").distinct()}


def site_rate_review(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Weekly review of the year-over-year change per site, written as one set
    of tables under `out`; returns the written detail rows."""
    written = write_report(site_rate_tables(Tables(spark, root).site_weekly),
                           out or work_path(spark, "site_rate_review"))
    return spark.read.parquet(written["detail"])


def _percent_sql(c: str) -> str:
    return f"CAST(CAST(round_even(round({c} * 100, 6), 0) AS BIGINT) AS VARCHAR) || '%'"


SITE_RATE_REVIEW_SQL = f"""
SELECT site, region, week, rate, {_percent_sql('rate')} AS rate_label, site_rate, {_percent_sql('site_rate')} AS site_rate_label
FROM (SELECT site, region, week, AVG(yoy_change) AS rate FROM site_weekly GROUP BY 1, 2, 3)
JOIN (SELECT site, AVG(yoy_change) AS site_rate FROM site_weekly GROUP BY 1) USING (site)
"""


# ---- root causes -----------------------------------------------------------

def cause_weekdays(raw: DataFrame) -> DataFrame:
    sd, st = tx.split_first("start", " ")
    ed, et = tx.split_first("end", " ")
    s, e = tm.parse_ymd(sd), tm.parse_ymd(ed)
    return raw.select("site", s.alias("start_date"), st.alias("start_time"), e.alias("end_date"),
                      et.alias("end_time"), tm.day_name(s).alias("start_weekday"), tm.day_name(e).alias("end_weekday"),
                      "process_path", "category", "subcategory", "root_cause", "commentary", "metric_a_bps")


def root_cause_weekdays(spark: SparkSession, root: str) -> DataFrame:
    """Root-cause log with start and end split into date and time, weekdays named."""
    return cause_weekdays(Tables(spark, root).root_causes)


def _split_sql(c: str) -> tuple[str, str]:
    d = f"try_strptime(split_part({c}, ' ', 1), '%Y-%m-%d')::DATE"
    t = f"CASE WHEN strpos({c}, ' ') > 0 THEN substr({c}, strpos({c}, ' ') + 1) END"
    return d, t


ROOT_CAUSE_WEEKDAYS_SQL = f"""
SELECT site, {_split_sql('start')[0]} AS start_date, {_split_sql('start')[1]} AS start_time,
       {_split_sql('"end"')[0]} AS end_date, {_split_sql('"end"')[1]} AS end_time,
       dayname({_split_sql('start')[0]}) AS start_weekday, dayname({_split_sql('"end"')[0]}) AS end_weekday,
       process_path, category, subcategory, root_cause, commentary, metric_a_bps
FROM root_causes
"""


def bps_by(raw: DataFrame, keys) -> DataFrame:
    return raw.groupBy(*keys).agg(F.coalesce(F.sum("metric_a_bps"), F.lit(0.0)).alias("bps"))


def root_cause_bps_by_path(spark: SparkSession, root: str) -> DataFrame:
    """Basis points attributed to each process path and root cause."""
    return bps_by(Tables(spark, root).root_causes, ["process_path", "root_cause"])


ROOT_CAUSE_BPS_BY_PATH_SQL = """
SELECT process_path, root_cause, COALESCE(SUM(metric_a_bps), 0.0) AS bps FROM root_causes GROUP BY 1, 2
"""


def root_cause_bps_total(spark: SparkSession, root: str) -> DataFrame:
    """Basis points attributed to each root cause across all paths."""
    return bps_by(Tables(spark, root).root_causes, ["root_cause"])


ROOT_CAUSE_BPS_TOTAL_SQL = """
SELECT root_cause, COALESCE(SUM(metric_a_bps), 0.0) AS bps FROM root_causes GROUP BY 1
"""


def root_cause_review(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole root-cause job: dashboard rows with weekdays, bps by path and cause,
    and by cause, written as one set of tables; returns one row per table."""
    raw = Tables(spark, root).root_causes
    tables = {"dashboard": cause_weekdays(raw), "bps_by_path": bps_by(raw, ["process_path", "root_cause"]),
              "bps_by_cause": bps_by(raw, ["root_cause"])}
    return publish(out or work_path(spark, "root_cause_review"), tables)
