"""Calendar totals, trends and checks over the volume table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.functions import time as tm
from tessera.operators import profile, relational, stats
from tessera.sources.tables import Tables

# The metric type counted by the scorecard and the trend fits.
SCORED_METRIC_TYPE = "type.category.subcategory"
# Volume rows count for the scorecard strictly after this moment.
SCORECARD_CUTOFF = "2024-12-31 00:00:00"
# Day zero of the trend fits' x axis, the start of the recent fit, and the end
# of the projection.
TREND_ORIGIN = dt.date(2025, 1, 1)
TREND_RECENT_FROM = dt.date(2025, 7, 1)
TREND_PROJECT_TO = dt.date(2026, 12, 31)


def _ts(s: str):
    return F.lit(s).cast("timestamp_ntz")


def valued(volume: DataFrame) -> DataFrame:
    return volume.filter(F.col("volume_metric").isNotNull())


def scored_volume(volume: DataFrame, cutoff: str = SCORECARD_CUTOFF,
                  metric_type: str = SCORED_METRIC_TYPE) -> DataFrame:
    """Rows of the scored metric type with a non-zero value, strictly after the
    cut-off (negative corrections stay). The range is on the raw timestamp so
    it reaches the Parquet scan."""
    return volume.filter((F.col("metric_type") == metric_type) & F.col("volume_metric").isNotNull()
                         & (F.col("volume_metric") != 0) & (F.col("metric_date") > _ts(cutoff)))


# ---- calendar totals -------------------------------------------------------

def daily_totals(volume: DataFrame) -> DataFrame:
    return (valued(volume).groupBy(F.to_date("metric_date").alias("date"))
            .agg(F.sum("volume_metric").alias("total_volume")))


def top_days(volume: DataFrame, k: int = 10) -> DataFrame:
    d = daily_totals(volume)
    return relational.top_k(d, [F.col("total_volume").desc(), F.col("date").asc()], k).select(
        "rank", "date", "total_volume")


def top_volume_days(spark: SparkSession, root: str) -> DataFrame:
    """The ten dates with the largest total volume."""
    return top_days(Tables(spark, root).volume_facts)


TOP_VOLUME_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, date) AS INTEGER) AS rank, date, total_volume
FROM (SELECT CAST(metric_date AS DATE) AS date, SUM(volume_metric) AS total_volume
      FROM volume_facts WHERE volume_metric IS NOT NULL GROUP BY 1)
ORDER BY total_volume DESC, date LIMIT 10
"""


def month_totals(volume: DataFrame) -> DataFrame:
    v = valued(volume)
    m = (v.groupBy(F.year("metric_date").alias("year"), F.month("metric_date").alias("month"))
         .agg(F.sum("volume_metric").alias("total_volume")))
    return m.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        tm.month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
        (F.col("year") * 100 + F.col("month")).cast("int").alias("month_order"),
        "total_volume", tx.millions_label("total_volume").alias("total_label"))


def monthly_volume_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total volume per calendar month, with month name and a millions label."""
    return month_totals(Tables(spark, root).volume_facts)


MONTHLY_VOLUME_TOTALS_SQL = """
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       monthname(make_date(year, month, 1)) AS month_name,
       CAST(year * 100 + month AS INTEGER) AS month_order, total_volume,
       printf('%.1fM', round_even(total_volume / 1e6, 1)) AS total_label
FROM (SELECT year(metric_date) AS year, month(metric_date) AS month, SUM(volume_metric) AS total_volume
      FROM volume_facts WHERE volume_metric IS NOT NULL GROUP BY 1, 2)
"""


def week_totals(volume: DataFrame) -> DataFrame:
    v = valued(volume)
    return (v.groupBy(tm.week_label("metric_date").alias("week_label"))
            .agg(F.sum("volume_metric").alias("total_volume"), F.count(F.lit(1)).alias("n_rows")))


def weekly_volume_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total volume per calendar-year + ISO-week label ('2024-W01' for 2024-12-31)."""
    return week_totals(Tables(spark, root).volume_facts)


WEEKLY_VOLUME_TOTALS_SQL = """
SELECT printf('%d-W%02d', year(metric_date), weekofyear(metric_date)) AS week_label,
       SUM(volume_metric) AS total_volume, COUNT(*) AS n_rows
FROM volume_facts WHERE volume_metric IS NOT NULL GROUP BY 1
"""


def quarter_totals(volume: DataFrame) -> DataFrame:
    v = valued(volume)
    q = (v.groupBy(tm.quarter_label("metric_date").alias("quarter_label"))
         .agg(F.sum("volume_metric").alias("total_volume")))
    return q.select("quarter_label", F.substring("quarter_label", -2, 2).alias("quarter_suffix"),
                    "total_volume", tx.millions_label("total_volume").alias("total_label"))


def quarterly_volume_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total volume per calendar quarter, with its label and two-character suffix."""
    return quarter_totals(Tables(spark, root).volume_facts)


QUARTERLY_VOLUME_TOTALS_SQL = """
SELECT quarter_label, right(quarter_label, 2) AS quarter_suffix, total_volume,
       printf('%.1fM', round_even(total_volume / 1e6, 1)) AS total_label
FROM (SELECT printf('%d-Q%d', year(metric_date), quarter(metric_date)) AS quarter_label,
             SUM(volume_metric) AS total_volume
      FROM volume_facts WHERE volume_metric IS NOT NULL GROUP BY 1)
"""


def share_of_year(volume: DataFrame) -> DataFrame:
    """Each month's total as a percentage of its year's total. The window runs
    over the month totals (twelve rows per year), not over the facts."""
    m = month_totals(volume)
    y = F.sum("total_volume").over(Window.partitionBy("year"))
    return m.select("year", "month", "month_name", "total_volume", y.alias("year_total")).withColumn(
        "pct_of_year", F.try_divide(F.col("total_volume") * 100.0, F.nullif(F.col("year_total"), F.lit(0.0))))


def monthly_share_of_year(spark: SparkSession, root: str) -> DataFrame:
    """Each month's total volume as a percentage of its year's total."""
    return share_of_year(Tables(spark, root).volume_facts)


MONTHLY_SHARE_OF_YEAR_SQL = """
SELECT year, month, month_name, total_volume, year_total,
       CASE WHEN year_total = 0 THEN NULL ELSE total_volume * 100.0 / year_total END AS pct_of_year
FROM (SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
             monthname(make_date(year, month, 1)) AS month_name, total_volume,
             SUM(total_volume) OVER (PARTITION BY year) AS year_total
      FROM (SELECT year(metric_date) AS year, month(metric_date) AS month, SUM(volume_metric) AS total_volume
            FROM volume_facts WHERE volume_metric IS NOT NULL GROUP BY 1, 2))
"""


def running_by_facility(volume: DataFrame) -> DataFrame:
    """Daily volume per facility and its running total. Rows are summed per
    facility and day first, so the window sorts days, not raw rows."""
    d = (valued(volume).filter(F.col("facility_id").isNotNull())
         .groupBy("facility_id", F.to_date("metric_date").alias("date"))
         .agg(F.sum("volume_metric").alias("daily_volume")))
    w = Window.partitionBy("facility_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return d.withColumn("running_volume", F.sum("daily_volume").over(w))


def running_volume_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume per facility with its cumulative total to date."""
    return running_by_facility(Tables(spark, root).volume_facts)


RUNNING_VOLUME_BY_FACILITY_SQL = """
SELECT facility_id, date, daily_volume,
       SUM(daily_volume) OVER (PARTITION BY facility_id ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_volume
FROM (SELECT facility_id, CAST(metric_date AS DATE) AS date, SUM(volume_metric) AS daily_volume
      FROM volume_facts WHERE facility_id IS NOT NULL AND volume_metric IS NOT NULL GROUP BY 1, 2)
"""


def country_totals(volume: DataFrame, facilities: DataFrame) -> DataFrame:
    """Volume per country: volume is summed per facility before the join, so
    the join sees one row per facility, and the dimension is broadcast."""
    per_fac = (valued(volume).groupBy("facility_id").agg(F.sum("volume_metric").alias("v")))
    pairs = facilities.select("facility_id", "country").distinct()
    return (per_fac.join(pairs, "facility_id")
            .groupBy("country").agg(F.sum("v").alias("total_volume")))


def skip_top_countries(volume: DataFrame, facilities: DataFrame, skip: int = 4) -> DataFrame:
    c = country_totals(volume, facilities)
    # one row per country: a small table, so a single ranking window is fine
    ranked = c.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_volume").desc(), F.col("country").asc())).cast("int"))
    return ranked.filter(F.col("rank") > skip).select("rank", "country", "total_volume")


def country_volume_skip_top(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked by total volume, without the four largest."""
    t = Tables(spark, root)
    return skip_top_countries(t.volume_facts, t.facility_dim)


COUNTRY_VOLUME_SKIP_TOP_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, country) AS INTEGER) AS rank, country, total_volume
  FROM (SELECT d.country, SUM(v.volume_metric) AS total_volume
        FROM volume_facts v JOIN (SELECT DISTINCT facility_id, country FROM facility_dim) d
          ON v.facility_id = d.facility_id
        WHERE v.volume_metric IS NOT NULL GROUP BY 1))
WHERE rank > 4
"""


# ---- checks ----------------------------------------------------------------

def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and cells of the volume table."""
    return profile.shape(Tables(spark, root).volume_facts)


TABLE_SHAPE_SQL = """
SELECT COUNT(*) AS n_rows, CAST(4 AS INTEGER) AS n_columns, COUNT(*) * 4 AS n_cells FROM volume_facts
"""


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the volume table before and after removing exact repeats."""
    return profile.duplicate_report(Tables(spark, root).volume_facts)


DUPLICATE_REPORT_SQL = """
SELECT CAST(SUM(k) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct, CAST(SUM(k - 1) AS BIGINT) AS repeated_rows,
       COUNT(*) FILTER (WHERE k > 1) AS repeated_groups
FROM (SELECT facility_id, volume_metric, metric_date, metric_type, COUNT(*) AS k
      FROM volume_facts GROUP BY ALL)
"""


def daily_facilities(volume: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct facilities per day (HyperLogLog++), exact row counts.
    rsd 0.01 keeps each day's sketch at 2^14 registers; small counts fall in
    the sketch's linear-counting range and come out exact in practice."""
    return (volume.groupBy(F.to_date("metric_date").alias("date"))
            .agg(F.approx_count_distinct("facility_id", rsd).cast("long").alias("approx_facilities"),
                 F.count(F.lit(1)).alias("n_rows")))


def daily_facilities_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct facilities reporting volume each day."""
    return daily_facilities(Tables(spark, root).volume_facts)


def type_quantiles(volume: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per metric type; each is a
    value of the group whose rank error is below n / accuracy."""
    v = valued(volume)
    return (v.groupBy("metric_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("volume_metric", [0.5, 0.9, 0.99], accuracy).alias("_q"))
            .select("metric_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def volume_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of volume per metric type."""
    return type_quantiles(Tables(spark, root).volume_facts)


def trimmed_volume(volume: DataFrame, metric_type: str = SCORED_METRIC_TYPE,
                   lo: float = 0.025, hi: float = 0.975) -> DataFrame:
    """Rows of one metric type inside the [lo, hi] quantiles of its own values,
    bounds taken before any row is removed; quantiles are exact, computed on
    value counts."""
    sub = volume.filter(F.col("metric_type") == metric_type)
    b = stats.exact_quantiles(sub, "volume_metric", [lo, hi], names=["_lo", "_hi"]).drop("n")
    return (relational.attach_row(sub, b)
            .filter(F.col("volume_metric").between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi"))


def volume_trim_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Scored-type volume rows inside the 2.5% and 97.5% quantiles of their values."""
    return trimmed_volume(Tables(spark, root).volume_facts)


VOLUME_TRIM_OUTLIERS_SQL = """
WITH sub AS (SELECT * FROM volume_facts WHERE metric_type = 'type.category.subcategory'),
b AS (SELECT quantile_cont(volume_metric, 0.025) AS lo, quantile_cont(volume_metric, 0.975) AS hi FROM sub)
SELECT sub.* FROM sub, b WHERE sub.volume_metric BETWEEN b.lo AND b.hi
"""


def unknown_facilities(volume: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facility ids of volume rows that the dimension does not know, with row
    counts. Volume is counted per id first; the anti join then runs on one row
    per id against the broadcast set of known ids."""
    per_id = volume.groupBy("facility_id").agg(F.count(F.lit(1)).alias("n_rows"))
    known = facilities.select("facility_id").distinct()
    return per_id.join(known, "facility_id", "left_anti")


def unknown_facility_rows(spark: SparkSession, root: str) -> DataFrame:
    """Volume facility ids unknown to the facility dimension, with row counts."""
    t = Tables(spark, root)
    return unknown_facilities(t.volume_facts, t.facility_dim)


UNKNOWN_FACILITY_ROWS_SQL = """
SELECT facility_id, COUNT(*) AS n_rows FROM volume_facts v
WHERE facility_id IS NULL OR NOT EXISTS (SELECT 1 FROM facility_dim d WHERE d.facility_id = v.facility_id)
GROUP BY 1
"""


def distinct_facility_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct facilities reporting volume and reporting quality events; a
    missing id counts as one value."""
    t = Tables(spark, root)
    a = t.volume_facts.agg(relational.n_distinct_with_null("facility_id").cast("long").alias("volume_facilities"))
    b = t.quality_events.agg(relational.n_distinct_with_null("facility_id").cast("long").alias("quality_facilities"))
    return relational.attach_row(a, b)


DISTINCT_FACILITY_COUNTS_SQL = """
SELECT (SELECT COUNT(DISTINCT facility_id) + MAX(CASE WHEN facility_id IS NULL THEN 1 ELSE 0 END) FROM volume_facts)
         AS volume_facilities,
       (SELECT COUNT(DISTINCT facility_id) + MAX(CASE WHEN facility_id IS NULL THEN 1 ELSE 0 END) FROM quality_events)
         AS quality_facilities
"""


# ---- trends ----------------------------------------------------------------

def scored_daily(volume: DataFrame) -> DataFrame:
    d = (scored_volume(volume).groupBy(F.to_date("metric_date").alias("date"))
         .agg(F.sum("volume_metric").alias("y")))
    return d.withColumn("x", F.datediff(F.col("date"), F.lit(TREND_ORIGIN)))


def trend_fits(volume: DataFrame) -> DataFrame:
    """Two least-squares lines of daily scored volume on days since 2025-01-01:
    over all dates and over dates from 2025-07-01."""
    d = scored_daily(volume).withColumn(
        "_fits", F.when(F.col("date") >= F.lit(TREND_RECENT_FROM), F.array(F.lit("all"), F.lit("recent")))
        .otherwise(F.array(F.lit("all"))))
    d = d.select("x", "y", "date", F.explode("_fits").alias("fit"))
    fits = stats.linear_fit(d, "x", "y", ["fit"])
    names = d.sparkSession.createDataFrame([("all",), ("recent",)], "fit string")
    ok = (F.col("n") >= 2)
    return names.join(fits, "fit", "left").select(
        "fit", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok & F.col("slope").isNotNull(), F.col("r2")).alias("r2"))


def volume_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares linear trend of daily scored volume, on all days and on recent days."""
    return trend_fits(Tables(spark, root).volume_facts)


VOLUME_TREND_FIT_SQL = """
WITH d AS (SELECT CAST(metric_date AS DATE) AS date, SUM(volume_metric) AS y FROM volume_facts
           WHERE metric_type = 'type.category.subcategory' AND volume_metric IS NOT NULL AND volume_metric <> 0
             AND metric_date > TIMESTAMP '2024-12-31 00:00:00' GROUP BY 1),
p AS (SELECT 'all' AS fit, date_diff('day', DATE '2025-01-01', date) AS x, y FROM d
      UNION ALL SELECT 'recent', date_diff('day', DATE '2025-01-01', date), y FROM d WHERE date >= DATE '2025-07-01')
SELECT f.fit, COUNT(p.x) AS n,
       CASE WHEN COUNT(p.x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN COUNT(p.x) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN COUNT(p.x) >= 2 AND regr_slope(y, x) IS NOT NULL THEN regr_r2(y, x) END AS r2
FROM (VALUES ('all'), ('recent')) f(fit) LEFT JOIN p ON p.fit = f.fit GROUP BY f.fit
"""


def trend_projection(volume: DataFrame) -> DataFrame:
    """Each fit's value for every calendar date from its first day ('all': the
    earliest date with data; 'recent': 2025-07-01) through 2026-12-31."""
    fits = trend_fits(volume)
    first = scored_daily(volume).agg(F.min("date").alias("d0"))
    start = F.when(F.col("fit") == "all", F.col("d0")).otherwise(F.lit(TREND_RECENT_FROM))
    rows = (relational.attach_row(fits, first).withColumn("_start", start)
            .filter(F.col("_start").isNotNull())
            .select("fit", "slope", "intercept",
                    F.explode(F.sequence(F.col("_start"), F.lit(TREND_PROJECT_TO))).alias("date")))
    x = F.datediff(F.col("date"), F.lit(TREND_ORIGIN))
    return rows.select("fit", "date", x.cast("int").alias("x"),
                       (F.col("intercept") + F.col("slope") * x).alias("projected_volume"))


def volume_trend_projection(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume projected by each trend fit from its first day through 2026-12-31."""
    return trend_projection(Tables(spark, root).volume_facts)


def calendar_report(volume: DataFrame) -> DataFrame:
    """Top days and totals by month, ISO week and quarter as one long table:
    section, period label, sort key, total and millions label."""
    days = top_days(volume).select(
        F.lit("top_days").alias("section"), F.col("date").cast("string").alias("period_label"),
        F.col("rank").cast("long").alias("sort_key"), "total_volume")
    months = month_totals(volume).select(
        F.lit("month").alias("section"),
        F.concat_ws(" ", "month_name", F.col("year").cast("string")).alias("period_label"),
        F.col("month_order").cast("long").alias("sort_key"), "total_volume")
    weeks = week_totals(volume).select(
        F.lit("week").alias("section"), F.col("week_label").alias("period_label"),
        (F.substring("week_label", 1, 4).cast("long") * 100 + F.substring("week_label", -2, 2).cast("long"))
        .alias("sort_key"), "total_volume")
    quarters = quarter_totals(volume).select(
        F.lit("quarter").alias("section"), F.col("quarter_label").alias("period_label"),
        (F.substring("quarter_label", 1, 4).cast("long") * 10 + F.substring("quarter_label", -1, 1).cast("long"))
        .alias("sort_key"), "total_volume")
    out = days.unionByName(months).unionByName(weeks).unionByName(quarters)
    return out.withColumn("total_label", tx.millions_label("total_volume"))


def calendar_totals_report(spark: SparkSession, root: str) -> DataFrame:
    """Top days and totals by month, ISO week and quarter with labels, as one report."""
    return calendar_report(Tables(spark, root).volume_facts)
