"""Forecast accuracy, downtime runs and approved incidents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import rules
from tessera.functions import time as tm
from tessera.operators import profile, stats
from tessera.session import work_path
from tessera.sources.report import staged
from tessera.sources.tables import Tables

# Forecasts count strictly after this moment.
FORECAST_CUTOFF = "2024-12-31 23:59:59"
# Downtime runs count from this date; incidents from this moment.
DOWNTIME_FROM = "2025-01-01 00:00:00"
INCIDENT_FROM = "2024-12-31 00:00:00"
# Default end of the recent-forecast window and its length in days.
RECENT_AS_OF = dt.datetime(2025, 12, 31, 0, 0, 0)
RECENT_DAYS = 7
# Percentage tolerance of an aligned forecast.
TOLERANCE = 5.0
FORECAST_VALUES = ("forecast_value_a", "forecast_value_b", "actual_value_a", "actual_value_b")
# Average number of rows of the incident report that one task makes.
REPORT_ROWS_PER_TASK = 2_000_000
RUN_KEY = ("facility_id", "country", "facility_type", "process_name", "process_group", "start_time", "end_time")


def _ts(s: str):
    return F.lit(s).cast("timestamp_ntz")


def daily_accuracy(forecasts: DataFrame, cutoff: str = FORECAST_CUTOFF, tolerance: float = TOLERANCE) -> DataFrame:
    """Daily means of forecast and actual values per region and facility where
    all four values are positive, with the percentage difference (rounded half
    away from zero) and the alignment status of the unrounded difference."""
    cond = F.col("forecast_timestamp") > _ts(cutoff)
    for c in FORECAST_VALUES:
        cond = cond & (F.col(c) > 0)
    g = (forecasts.filter(cond)
         .groupBy("region", "facility_id", F.to_date("forecast_timestamp").alias("forecast_date"))
         .agg(*[F.avg(c).alias(c) for c in FORECAST_VALUES], F.max("last_update_date").alias("last_update_date")))
    out = g
    for m in ("a", "b"):
        raw = rules.variance_pct(f"actual_value_{m}", f"forecast_value_{m}", digits=None)
        out = out.withColumn(f"_raw_{m}", raw)
    return out.select(
        "region", "facility_id", "forecast_date", *FORECAST_VALUES,
        F.round("_raw_a", 2).alias("forecast_a_pct_diff"), F.round("_raw_b", 2).alias("forecast_b_pct_diff"),
        rules.exceeds_status("_raw_a", tolerance).alias("forecast_a_alignment_status"),
        rules.exceeds_status("_raw_b", tolerance).alias("forecast_b_alignment_status"),
        "last_update_date")


def forecast_accuracy_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily forecast accuracy for measures a and b per region and facility."""
    return daily_accuracy(Tables(spark, root).forecast_metrics)


FORECAST_ACCURACY_DAILY_SQL = """
SELECT region, facility_id, forecast_date, fa AS forecast_value_a, fb AS forecast_value_b,
       aa AS actual_value_a, ab AS actual_value_b,
       round((aa - fa) * 100.0 / fa, 2) AS forecast_a_pct_diff, round((ab - fb) * 100.0 / fb, 2) AS forecast_b_pct_diff,
       CASE WHEN abs((aa - fa) * 100.0 / fa) > 5 THEN 'Not Aligned' ELSE 'Aligned' END AS forecast_a_alignment_status,
       CASE WHEN abs((ab - fb) * 100.0 / fb) > 5 THEN 'Not Aligned' ELSE 'Aligned' END AS forecast_b_alignment_status,
       last_update_date
FROM (SELECT region, facility_id, CAST(forecast_timestamp AS DATE) AS forecast_date,
             AVG(forecast_value_a) AS fa, AVG(forecast_value_b) AS fb, AVG(actual_value_a) AS aa,
             AVG(actual_value_b) AS ab, MAX(last_update_date) AS last_update_date
      FROM forecast_metrics
      WHERE forecast_timestamp > TIMESTAMP '2024-12-31 23:59:59' AND forecast_value_a > 0 AND forecast_value_b > 0
        AND actual_value_a > 0 AND actual_value_b > 0
      GROUP BY 1, 2, 3)
"""


def alignment_share(daily: DataFrame) -> DataFrame:
    g = daily.groupBy("region", F.year("forecast_date").alias("year"), tm.iso_week("forecast_date").alias("week_number"))
    return g.agg(F.count(F.lit(1)).alias("facility_days"),
                 F.count_if(F.col("forecast_a_alignment_status") == "Aligned").alias("aligned_days")).select(
        "region", F.col("year").cast("int"), F.col("week_number").cast("int"), "facility_days",
        F.col("aligned_days").cast("long"),
        F.try_divide(F.nullif(F.col("aligned_days"), F.lit(0)) * 100.0, F.col("facility_days")).alias("aligned_pct"))


def forecast_alignment_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of a region's facility-days whose measure a forecast is aligned, per ISO week."""
    return alignment_share(forecast_accuracy_daily(spark, root))


FORECAST_ALIGNMENT_SHARE_SQL = f"""
SELECT region, CAST(year(forecast_date) AS INTEGER) AS year, CAST(weekofyear(forecast_date) AS INTEGER) AS week_number,
       COUNT(*) AS facility_days, COUNT(*) FILTER (WHERE forecast_a_alignment_status = 'Aligned') AS aligned_days,
       CASE WHEN COUNT(*) FILTER (WHERE forecast_a_alignment_status = 'Aligned') = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE forecast_a_alignment_status = 'Aligned') * 100.0 / COUNT(*) END AS aligned_pct
FROM ({FORECAST_ACCURACY_DAILY_SQL}) GROUP BY 1, 2, 3
"""


def recent(forecasts: DataFrame, as_of: dt.datetime = RECENT_AS_OF, days: int = RECENT_DAYS) -> DataFrame:
    end = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return forecasts.filter((F.col("forecast_timestamp") >= tm.lookback(end, days))
                            & (F.col("forecast_timestamp") < end))


def recent_forecasts(spark: SparkSession, root: str, as_of: dt.datetime = RECENT_AS_OF) -> DataFrame:
    """Forecast rows of the seven days before a given moment."""
    return recent(Tables(spark, root).forecast_metrics, as_of)


RECENT_FORECASTS_SQL = """
SELECT * FROM forecast_metrics
WHERE forecast_timestamp >= TIMESTAMP '2025-12-31 00:00:00' - INTERVAL 7 DAY
  AND forecast_timestamp < TIMESTAMP '2025-12-31 00:00:00'
"""


def epoch_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Forecast hours as epoch seconds and back."""
    f = Tables(spark, root).forecast_metrics
    s = tm.epoch_seconds("forecast_timestamp")
    return f.select("forecast_timestamp", s.alias("epoch_seconds")).withColumn(
        "restored", tm.from_epoch("epoch_seconds"))


EPOCH_ROUND_TRIP_SQL = """
SELECT forecast_timestamp, CAST(epoch(forecast_timestamp) AS BIGINT) AS epoch_seconds,
       CAST(make_timestamp(CAST(epoch(forecast_timestamp) AS BIGINT) * 1000000) AS TIMESTAMP) AS restored
FROM forecast_metrics
"""

SUMMARY_COLUMNS = ("forecast_timestamp", "last_update_date") + FORECAST_VALUES


def summary(forecasts: DataFrame) -> DataFrame:
    """min, quartiles, mean, max and missing count per column; times as epoch seconds."""
    as_num = []
    for c in SUMMARY_COLUMNS:
        v = tm.epoch_seconds_frac(c) if c in ("forecast_timestamp", "last_update_date") else F.col(c)
        as_num.append(F.struct(F.lit(c).alias("column_name"), v.cast("double").alias("v")))
    long = forecasts.select(F.inline(F.array(*as_num)))
    q = stats.exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"], ["q1", "median", "q3"])
    m = long.groupBy("column_name").agg(F.min("v").alias("min"), F.avg("v").alias("mean"), F.max("v").alias("max"),
                                        F.count_if(F.col("v").isNull()).cast("long").alias("n_missing"))
    return m.join(q.drop("n"), "column_name", "left").select(
        "column_name", "min", "q1", "median", "mean", "q3", "max", "n_missing")


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of every numeric and time column of the forecast table."""
    return summary(Tables(spark, root).forecast_metrics)


FORECAST_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, MIN(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
  AVG(v) AS mean, quantile_cont(v, 0.75) AS q3, MAX(v) AS max, COUNT(*) FILTER (WHERE v IS NULL) AS n_missing
  FROM (SELECT {('epoch_us(' + c + ') / 1e6') if c in ('forecast_timestamp', 'last_update_date') else c} AS v
        FROM forecast_metrics)"""
    for c in SUMMARY_COLUMNS)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value count and any-missing flag for every forecast column."""
    return profile.null_counts(Tables(spark, root).forecast_metrics)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) > 0 AS has_nulls FROM forecast_metrics"
    for c in ("region", "facility_id", "forecast_timestamp", "last_update_date") + FORECAST_VALUES)


def forecast_fit_band(spark: SparkSession, root: str) -> DataFrame:
    """Linear fit of actual on forecast value a with its 95% band on an 80-point grid."""
    return stats.fit_band(Tables(spark, root).forecast_metrics, "forecast_value_a", "actual_value_a", 80, 0.95)


# ---- downtime and incidents ------------------------------------------------

def downtime(performance: DataFrame, start: str = DOWNTIME_FROM) -> DataFrame:
    """Downtime per reported run: repeated reports of one run (same facility,
    process and times) merge, their hours averaged."""
    p = performance.filter(F.col("facility_type").isNotNull() & (F.col("start_time") >= _ts(start)))
    g = p.groupBy(*RUN_KEY).agg(F.avg("total_hours").alias("total_hours"))
    return g.select(
        "facility_id", F.col("country").alias("region_name"), "facility_type",
        F.col("process_name").alias("process_area"), "process_group",
        F.year("start_time").cast("int").alias("year"), F.to_date("start_time").alias("event_date"),
        "start_time", "end_time", tm.minutes_between("start_time", "end_time").cast("long").alias("total_downtime_minutes"),
        tm.iso_week("start_time").cast("int").alias("week_number"), "total_hours")


def downtime_runs(spark: SparkSession, root: str) -> DataFrame:
    """Downtime per reported process run after the cut-off."""
    return downtime(Tables(spark, root).performance_log)


DOWNTIME_RUNS_SQL = """
SELECT facility_id, country AS region_name, facility_type, process_name AS process_area, process_group,
       CAST(year(start_time) AS INTEGER) AS year, CAST(start_time AS DATE) AS event_date, start_time, end_time,
       CAST(trunc(epoch_us(end_time - start_time) / 60e6) AS BIGINT) AS total_downtime_minutes,
       CAST(weekofyear(start_time) AS INTEGER) AS week_number, AVG(total_hours) AS total_hours
FROM performance_log WHERE facility_type IS NOT NULL AND start_time >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY facility_id, country, facility_type, process_name, process_group, start_time, end_time
"""

EVENT_ATTRIBUTES = ("event_id", "event_date", "facility_id", "category", "root_cause", "shift_id", "event_units")


def approved_ids(status: DataFrame, approved: str = "approved") -> DataFrame:
    return status.filter(F.col("status") == approved).select("event_id").distinct()


def approved_events(events: DataFrame, status: DataFrame, start: str = INCIDENT_FROM) -> DataFrame:
    """Distinct approved event reports from `start`: an event approved twice or
    delivered twice identically counts once; a re-report with other units
    counts again."""
    e = events.filter(F.col("event_date") >= _ts(start))
    return e.join(approved_ids(status), "event_id", "left_semi").select(*EVENT_ATTRIBUTES).distinct()


def approved_incidents(events: DataFrame, status: DataFrame) -> DataFrame:
    a = approved_events(events, status)
    return a.select(F.lit("approved").alias("incident_status"), "facility_id",
                    F.to_date("event_date").alias("incident_date"), F.col("shift_id").alias("shift"),
                    F.col("event_units").alias("affected_units"), "category", "root_cause",
                    F.col("event_id").alias("incident_id"))


def approved_incident_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct approved quality incident reports at or after the cut-off."""
    t = Tables(spark, root)
    return approved_incidents(t.quality_events, t.event_status)


APPROVED_INCIDENT_ROWS_SQL = """
SELECT 'approved' AS incident_status, facility_id, CAST(event_date AS DATE) AS incident_date, shift_id AS shift,
       event_units AS affected_units, category, root_cause, event_id AS incident_id
FROM (SELECT DISTINCT event_id, event_date, facility_id, category, root_cause, shift_id, event_units
      FROM quality_events q
      WHERE event_date >= TIMESTAMP '2024-12-31 00:00:00'
        AND EXISTS (SELECT 1 FROM event_status s WHERE s.event_id = q.event_id AND s.status = 'approved'))
"""


def incident_report(daily: DataFrame, runs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Forecast accuracy per facility-day with that day's downtime runs and
    approved incidents attached by two left joins, keeping the fan-out of both.

    The report has a row for every pair of run and incident, far more than its
    inputs. So the second join is dealt by the rows it will make: to more tasks the
    longer the report is, and a facility-day with very many pairs to several."""
    spark = daily.sparkSession
    d = runs.select(F.col("facility_id").alias("_df"), F.col("event_date").alias("_dd"), "total_downtime_minutes",
                    F.col("total_hours").alias("downtime_total_hours"))
    i = incidents.select(F.col("facility_id").alias("_if"), F.col("incident_date").alias("_id"), "affected_units")
    j = daily.join(d, (daily["facility_id"] == d["_df"]) & (daily["forecast_date"] == d["_dd"]), "left").select(
        "forecast_date", "region", "facility_id", "forecast_b_pct_diff", "forecast_a_pct_diff",
        "forecast_b_alignment_status", "forecast_a_alignment_status", "total_downtime_minutes", "downtime_total_hours")
    j, i = staged(j, work_path(spark, "forecast-downtime")), staged(i, work_path(spark, "forecast-incidents"))

    pairs = j.groupBy("facility_id", "forecast_date").agg(F.count(F.lit(1)).alias("_n")).join(
        i.groupBy("_if", "_id").agg(F.count(F.lit(1)).alias("_m")),
        (F.col("facility_id") == F.col("_if")) & (F.col("forecast_date") == F.col("_id"))).select(
        F.col("_if").alias("_pf"), F.col("_id").alias("_pd"), (F.col("_n") * F.col("_m")).alias("_pairs"))
    tasks = (pairs.agg(F.sum("_pairs")).first()[0] or 0) // REPORT_ROWS_PER_TASK + spark.sparkContext.defaultParallelism
    large = pairs.filter(F.col("_pairs") > REPORT_ROWS_PER_TASK).withColumn(
        "_parts", F.ceil(F.col("_pairs") / REPORT_ROWS_PER_TASK)).drop("_pairs")
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    # rows of the first join are dealt to the parts of their day, and every part has all incidents
    j = (j.withColumn("_row", F.monotonically_increasing_id())
         .join(large, (F.col("facility_id") == F.col("_pf")) & (F.col("forecast_date") == F.col("_pd")), "left")
         .withColumn("_part", F.pmod("_row", parts)).drop("_row", "_pf", "_pd", "_parts")
         .repartition(tasks, "facility_id", "forecast_date", "_part"))
    i = (i.join(large, (F.col("_if") == F.col("_pf")) & (F.col("_id") == F.col("_pd")), "left")
         .select("_if", "_id", "affected_units", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_ip"))
         .repartition(tasks, "_if", "_id", "_ip"))
    same = (F.col("facility_id") == F.col("_if")) & (F.col("forecast_date") == F.col("_id")) & (F.col("_part") == F.col("_ip"))
    return j.join(i, same, "left").drop("_part", "_if", "_id", "_ip")


def forecast_incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Forecast accuracy per facility-day with its downtime runs and approved incidents."""
    t = Tables(spark, root)
    return incident_report(daily_accuracy(t.forecast_metrics), downtime(t.performance_log),
                           approved_incidents(t.quality_events, t.event_status))


FORECAST_INCIDENT_REPORT_SQL = f"""
SELECT f.forecast_date, f.region, f.facility_id, f.forecast_b_pct_diff, f.forecast_a_pct_diff,
       f.forecast_b_alignment_status, f.forecast_a_alignment_status, d.total_downtime_minutes,
       d.total_hours AS downtime_total_hours, i.affected_units
FROM ({FORECAST_ACCURACY_DAILY_SQL}) f
LEFT JOIN ({DOWNTIME_RUNS_SQL}) d ON d.facility_id = f.facility_id AND d.event_date = f.forecast_date
LEFT JOIN ({APPROVED_INCIDENT_ROWS_SQL}) i ON i.facility_id = f.facility_id AND i.incident_date = f.forecast_date
"""
