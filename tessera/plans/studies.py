"""Exploratory studies: segment rates, trends and projections, trimmed
correlations, hourly candles, weekday merges and the multi-table study reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import numeric as nm
from tessera.functions import time as tm
from tessera.operators import ordered, profile, relational, stats
from tessera.plans import performance, quality, shift, volume
from tessera.session import work_path
from tessera.sources.report import publish
from tessera.sources.tables import Tables

BALANCE_THRESHOLD = 5000.0
TREND_RECENT_YEAR = 2000
PROJECT_TO_YEAR = 2050
LINEITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def balance_rates(customers: DataFrame, threshold: float = BALANCE_THRESHOLD) -> DataFrame:
    return (customers.groupBy("c_mktsegment")
            .agg(F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("c_acctbal") > threshold).alias("n_high"))
            .select("c_mktsegment", "n_customers", F.col("n_high").cast("long"),
                    nm.percent_nonzero("n_high", "n_customers").alias("high_pct")))


def segment_balance_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per customer segment, the percentage of customers with a balance above 5000."""
    return balance_rates(Tables(spark, root).customer)


SEGMENT_BALANCE_RATES_SQL = """
SELECT c_mktsegment, COUNT(*) AS n_customers, COUNT(*) FILTER (WHERE c_acctbal > 5000) AS n_high,
       CASE WHEN COUNT(*) FILTER (WHERE c_acctbal > 5000) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE c_acctbal > 5000) * 100.0 / COUNT(*) END AS high_pct
FROM customer GROUP BY 1
"""


TOP_PARTS = 10


def part_revenue(lineitem: DataFrame, part: DataFrame, k: int = TOP_PARTS) -> DataFrame:
    """The k parts with the largest net revenue (extended price less discount),
    ranked 1..k with ties broken by part key, with their names. Revenue is
    summed per part before the top-k, so each task keeps only its k best."""
    rev = lineitem.groupBy(F.col("l_partkey").alias("part_key")).agg(
        F.sum(F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))).alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"))
    top = relational.top_k(rev, [F.col("revenue").desc_nulls_last(), F.col("part_key").asc_nulls_last()], k)
    names = part.select(F.col("p_partkey").alias("part_key"), F.col("p_name").alias("part_name"))
    return top.join(names, "part_key", "left").select("rank", "part_key", "part_name", "revenue", "n_lines")


def top_parts_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten parts with the largest net line-item revenue."""
    t = Tables(spark, root)
    return part_revenue(t.lineitem, t.part)


TOP_PARTS_BY_REVENUE_SQL = """
SELECT r.rank, r.part_key, p.p_name AS part_name, r.revenue, r.n_lines
FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, part_key ASC NULLS LAST) AS INTEGER) AS rank,
             part_key, revenue, n_lines
      FROM (SELECT l_partkey AS part_key, SUM(l_extendedprice * (1.0 - l_discount)) AS revenue, COUNT(*) AS n_lines
            FROM lineitem GROUP BY 1)) r
LEFT JOIN part p ON p.p_partkey = r.part_key
WHERE r.rank <= 10
"""


def sales_tables(orders: DataFrame, lineitem: DataFrame, part: DataFrame, customer: DataFrame,
                 nation: DataFrame) -> dict[str, DataFrame]:
    """The sales profile: order value summary, top parts by revenue, orders per
    market segment, and box statistics of order value per nation and month."""
    summary = orders.agg(F.count(F.lit(1)).alias("n_orders"), F.count_distinct("o_custkey").alias("n_customers"),
                         F.avg("o_totalprice").alias("mean_value"), F.min("o_totalprice").alias("min_value"),
                         F.max("o_totalprice").alias("max_value"))
    cust = customer.select(F.col("c_custkey").alias("o_custkey"), "c_mktsegment", "c_nationkey")
    placed = orders.join(cust, "o_custkey", "left")
    segments = placed.groupBy("c_mktsegment").agg(F.count(F.lit(1)).alias("n_orders"),
                                                  F.avg("o_totalprice").alias("mean_value"))
    nations = nation.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"))
    by_place = (placed.join(nations, "c_nationkey", "left")
                .withColumn("month", F.date_format("o_orderdate", "yyyy-MM")))
    spread = stats.box_stats(by_place, "o_totalprice", ["nation", "month"])
    return {"order_summary": summary, "top_parts": part_revenue(lineitem, part),
            "segment_orders": segments, "nation_month_spread": spread}


def sales_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales profile over orders, line items, parts, customers and nations,
    written as one named set of tables; returns their listing."""
    t = Tables(spark, root)
    return publish(out or work_path(spark, "sales_profile"), sales_tables(t.orders, t.lineitem, t.part, t.customer, t.nation))


def price_trend(orders: DataFrame, recent_from: int = TREND_RECENT_YEAR, to_year: int = PROJECT_TO_YEAR) -> DataFrame:
    """Yearly mean order value with two least-squares lines (all years; years
    from `recent_from`), each projected from its first year to `to_year`."""
    yearly = (orders.filter(F.col("o_totalprice").isNotNull())
              .groupBy(F.year("o_orderdate").alias("year")).agg(F.avg("o_totalprice").alias("observed")))
    tagged = yearly.withColumn("fit", F.explode(F.when(F.col("year") >= recent_from,
                                                       F.array(F.lit("all"), F.lit("recent")))
                                                .otherwise(F.array(F.lit("all")))))
    fits = stats.linear_fit(tagged, "year", "observed", ["fit"])
    first = yearly.agg(F.min("year").alias("y0"))
    names = orders.sparkSession.createDataFrame([("all",), ("recent",)], "fit string")
    f = relational.attach_row(names.join(fits, "fit", "left"), first)
    ok = F.col("n") >= 2
    f = f.select("fit", F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"),
                 F.when(F.col("fit") == "all", F.col("y0")).otherwise(F.lit(recent_from)).alias("_start"))
    grid = f.filter(F.col("_start").isNotNull()).select(
        "fit", "slope", "intercept", F.explode(F.sequence(F.col("_start"), F.lit(to_year))).alias("year"))
    return grid.join(yearly, "year", "left").select(
        "fit", F.col("year").cast("int"), "observed", "slope", "intercept",
        (F.col("intercept") + F.col("slope") * F.col("year")).alias("projected"))


def yearly_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean order value with two linear trends projected to 2050."""
    return price_trend(Tables(spark, root).orders)


YEARLY_PRICE_TREND_SQL = """
WITH y AS (SELECT year(o_orderdate) AS year, AVG(o_totalprice) AS observed FROM orders
           WHERE o_totalprice IS NOT NULL GROUP BY 1),
f AS (SELECT 'all' AS fit, (SELECT MIN(year) FROM y) AS y0,
             CASE WHEN COUNT(*) >= 2 THEN regr_slope(observed, year) END AS slope,
             CASE WHEN COUNT(*) >= 2 THEN regr_intercept(observed, year) END AS intercept FROM y
      UNION ALL
      SELECT 'recent', 2000, CASE WHEN COUNT(*) >= 2 THEN regr_slope(observed, year) END,
             CASE WHEN COUNT(*) >= 2 THEN regr_intercept(observed, year) END FROM y WHERE year >= 2000)
SELECT f.fit, CAST(g.year AS INTEGER) AS year, y.observed, f.slope, f.intercept, f.intercept + f.slope * g.year AS projected
FROM f, range(f.y0, 2051) g(year) LEFT JOIN y ON y.year = g.year WHERE f.y0 IS NOT NULL
"""


def trimmed_correlations(lineitem: DataFrame) -> DataFrame:
    """Correlations among line-item measures after keeping rows whose quantity
    and price lie inside their own 2.5% and 97.5% quantiles."""
    kept = profile.trim_outliers(lineitem, ["l_quantity", "l_extendedprice"], 0.025, 0.975)
    return stats.correlation_pairs(kept, LINEITEM_MEASURES)


def lineitem_trimmed_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among line-item measures after trimming extreme quantities and prices."""
    return trimmed_correlations(Tables(spark, root).lineitem)


LINEITEM_TRIMMED_CORRELATIONS_SQL = """
WITH b AS (SELECT quantile_cont(l_quantity, 0.025) AS q0, quantile_cont(l_quantity, 0.975) AS q1,
                  quantile_cont(l_extendedprice, 0.025) AS p0, quantile_cont(l_extendedprice, 0.975) AS p1
           FROM lineitem),
k AS (SELECT l.* FROM lineitem l, b WHERE l_quantity BETWEEN q0 AND q1 AND l_extendedprice BETWEEN p0 AND p1)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n_pairs,
       CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0
            THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r FROM k
""" for i, a in enumerate(LINEITEM_MEASURES) for b in LINEITEM_MEASURES[:i])


def candles(events: DataFrame, key: str = "event_type", ts: str = "ts", value: str = "value",
            tie: str = "event_id") -> DataFrame:
    """Hourly open, high, low, close and count per key. Open is the value of the
    earliest row (ties by smaller id, then smaller value), close of the latest
    (ties by larger id, then larger value); rows without a value are counted
    but carry no price."""
    has = F.col(value).isNotNull()
    order = F.when(has, F.struct(F.col(ts), F.col(tie), F.col(value)))
    return (events.groupBy(key, F.date_trunc("hour", F.col(ts)).alias("hour"))
            .agg(F.min_by(F.col(value), order).alias("open"), F.max(value).alias("high"),
                 F.min(value).alias("low"), F.max_by(F.col(value), order).alias("close"),
                 F.count(F.lit(1)).alias("n_events")))


def hourly_event_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly open, high, low, close and count of event values per event type."""
    c = candles(Tables(spark, root).events)
    return c.select("event_type", F.col("hour").cast("timestamp_ntz"), "open", "high", "low", "close", "n_events")


HOURLY_EVENT_CANDLES_SQL = """
SELECT event_type, date_trunc('hour', ts) AS hour,
       arg_min(value, (ts, event_id, value)) FILTER (WHERE value IS NOT NULL) AS open, MAX(value) AS high,
       MIN(value) AS low, arg_max(value, (ts, event_id, value)) FILTER (WHERE value IS NOT NULL) AS close,
       COUNT(*) AS n_events
FROM events GROUP BY 1, 2
"""


def weekday_merge(vol: DataFrame, buffer: DataFrame) -> DataFrame:
    """Daily facility volume paired with daily buffer minutes of the same
    facility on the same weekday name (not the same date): every matching pair
    of days is kept, and a missing facility id matches itself."""
    left = (vol.filter(F.col("volume_metric").isNotNull())
            .groupBy("facility_id", F.to_date("metric_date").alias("volume_date"))
            .agg(F.sum("volume_metric").alias("daily_volume"))
            .withColumn("weekday", tm.day_name("volume_date")))
    right = (buffer.groupBy("facility_id", F.to_date("event_start").alias("buffer_date"))
             .agg(F.sum("minutes_affected").alias("buffer_minutes"))
             .withColumn("weekday", tm.day_name("buffer_date")))
    j = relational.null_safe_join(left, right, ["facility_id", "weekday"], "inner")
    return j.select("facility_id", "weekday", "volume_date", "daily_volume", "buffer_date", "buffer_minutes")


def weekday_volume_buffer_merge(spark: SparkSession, root: str) -> DataFrame:
    """Daily facility volume merged with daily buffer minutes on facility and weekday name."""
    t = Tables(spark, root)
    return weekday_merge(t.volume_facts, t.buffer_events)


WEEKDAY_VOLUME_BUFFER_MERGE_SQL = """
WITH l AS (SELECT facility_id, CAST(metric_date AS DATE) AS volume_date, SUM(volume_metric) AS daily_volume
           FROM volume_facts WHERE volume_metric IS NOT NULL GROUP BY 1, 2),
r AS (SELECT facility_id, CAST(event_start AS DATE) AS buffer_date, SUM(minutes_affected) AS buffer_minutes
      FROM buffer_events GROUP BY 1, 2)
SELECT l.facility_id, dayname(l.volume_date) AS weekday, l.volume_date, l.daily_volume, r.buffer_date, r.buffer_minutes
FROM l JOIN r ON l.facility_id IS NOT DISTINCT FROM r.facility_id AND dayname(l.volume_date) = dayname(r.buffer_date)
"""


# ---- study reports ---------------------------------------------------------

def summary_table(df: DataFrame, numeric_cols, time_cols) -> DataFrame:
    """Min, quartiles, mean, max and missing count per column, times in epoch seconds."""
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in numeric_cols]
    parts += [F.struct(F.lit(c).alias("column_name"), tm.epoch_seconds_frac(c).alias("v")) for c in time_cols]
    long = df.select(F.inline(F.array(*parts)))
    q = stats.exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"], ["q1", "median", "q3"])
    m = long.groupBy("column_name").agg(F.min("v").alias("min"), F.avg("v").alias("mean"), F.max("v").alias("max"),
                                        F.count_if(F.col("v").isNull()).alias("n_missing"))
    return m.join(q.drop("n"), "column_name", "left")


def activity_study(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Facility activity study: distinct facility counts, summaries of volume and
    buffer minutes, weekday hours in long form, the weekday merge of volume
    and buffer days, and a fit of actual on forecast with its band."""
    t = Tables(spark, root)
    counts = relational.attach_row(
        t.volume_facts.agg(relational.n_distinct_with_null("facility_id").alias("volume_facilities")),
        t.buffer_events.agg(relational.n_distinct_with_null("facility_id").alias("buffer_facilities")))
    tables = {
        "distinct_counts": counts,
        "volume_summary": summary_table(t.volume_facts, ["volume_metric"], ["metric_date"]),
        "buffer_summary": summary_table(t.buffer_events, ["minutes_affected"], ["event_start", "event_end"]),
        "weekday_hours": performance.weekday_totals(t.performance_log),
        "weekday_merge": weekday_merge(t.volume_facts, t.buffer_events),
        "fit_band": stats.fit_band(t.forecast_metrics, "forecast_value_a", "actual_value_a", 80, 0.95),
    }
    return publish(out or work_path(spark, "activity_study"), tables)


def cohort_durations(events: DataFrame) -> DataFrame:
    """Per event month: events and the mean months since the facility's first
    event (its cohort month)."""
    first = events.groupBy("facility_id").agg(F.min("event_date").alias("_first"))
    e = events.join(first, "facility_id")
    months = F.months_between(F.trunc("event_date", "month"), F.trunc("_first", "month"))
    return (e.groupBy(F.date_format("event_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.avg(months).alias("mean_months_since_cohort")))


def quarterly_means(snapshots: DataFrame, year: int | None = None) -> DataFrame:
    """Rows and mean of the non-null snapshot values per quarter label, over one
    calendar year when `year` is given (the filter reaches the Parquet scan)."""
    s = snapshots
    if year is not None:
        lo = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
        s = s.filter((F.col("snapshot_date") >= lo) & (F.col("snapshot_date") < hi))
    return (s.groupBy(tm.quarter_label("snapshot_date").alias("quarter_label"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("total_value").alias("mean_value")))


def quarterly_mean_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean snapshot value per quarter label of 2025, every country and repeat included."""
    return quarterly_means(Tables(spark, root).value_snapshots, 2025)


QUARTERLY_MEAN_VALUE_SQL = """
SELECT printf('%d-Q%d', year(snapshot_date), quarter(snapshot_date)) AS quarter_label, COUNT(*) AS n_rows,
       AVG(total_value) AS mean_value
FROM value_snapshots WHERE year(snapshot_date) = 2025 GROUP BY 1
"""


def cohort_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cohort trends: event counts per week label, mean value per quarter, and
    months since each facility's first event, by month."""
    t = Tables(spark, root)
    e = t.quality_events
    weekly = e.groupBy(tm.week_label("event_date").alias("week_label")).agg(F.count(F.lit(1)).alias("n_events"))
    quarterly = quarterly_means(t.value_snapshots)
    return publish(out or work_path(spark, "cohort_trends"), {
        "weekly_events": weekly, "quarterly_value": quarterly, "durations_by_month": cohort_durations(e)})


def seasonality_review(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hot-spot facilities, weekday spread of daily units, and each month's share
    of its year over the earlier (before 2025) and current periods appended."""
    t = Tables(spark, root)
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    v = t.volume_facts
    earlier, current = v.filter(F.col("metric_date") < cut), v.filter(F.col("metric_date") >= cut)
    combined = earlier.unionByName(current)
    return publish(out or work_path(spark, "seasonality_review"), {
        "hotspots": quality.hotspots(t.quality_events),
        "weekday_spread": quality.weekday_spread(t.quality_events),
        "monthly_share": volume.share_of_year(combined)})


def missing_data_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Missing-data audit: rows missing values by country, drop impact,
    backfilled readings and country volume totals without the top four."""
    t = Tables(spark, root)
    clean = shift.clean_readings(t.shift_readings).select("row_no", "actual_value")
    return publish(out or work_path(spark, "missing_data_audit"), {
        "missing_by_country": performance.missing_by_country_of(t.performance_log),
        "dropna_impact": profile.dropna_impact(t.performance_log),
        "backfilled_readings": ordered.backfill(clean, "actual_value", "row_no", "filled_actual"),
        "country_totals_skip_top": volume.skip_top_countries(t.volume_facts, t.facility_dim)})
