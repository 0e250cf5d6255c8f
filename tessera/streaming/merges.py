"""Upsert jobs: batches of rows merged into keyed tables. Each table stores
mergeable partial state (sums, counts, sets), so merging the input in any split
of batches gives the same table as merging it at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.session import work_path
from tessera.sources.tables import Tables
from tessera.streaming.keyed import KeyedTable, latest_by

FORECAST_KEY = ("facility_id", "forecast_timestamp")
FORECAST_COLUMNS = ("region", "facility_id", "forecast_timestamp", "last_update_date", "forecast_value_a",
                    "forecast_value_b", "actual_value_a", "actual_value_b")
# The latest update wins; ties go to the greatest remaining values.
FORECAST_ORDER = ("last_update_date", "region", "forecast_value_a", "forecast_value_b", "actual_value_a", "actual_value_b")
RUN_KEY = ("facility_id", "country", "facility_type", "process_name", "process_group", "start_time", "end_time")
HOURS = ("total_hours", "metric_a_hours", "metric_b_hours", "metric_c_hours", "metric_d_hours", "metric_e_hours")


# ---- latest forecast per key ------------------------------------------------

def merge_forecasts(table: KeyedTable, batch: DataFrame, batch_id: str) -> bool:
    """Keep, per facility and forecast hour, the row with the latest update. Ties
    on the update time are broken by the remaining columns (greatest first,
    nulls losing), a total order, so the table is the same however the input is
    split into batches and in whatever order they arrive."""
    return table.merge(batch.select(*FORECAST_COLUMNS), batch_id, latest_forecasts)


def latest_forecasts(u: DataFrame) -> DataFrame:
    return latest_by(u, FORECAST_KEY, FORECAST_ORDER)


def forecast_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, FORECAST_KEY, latest_forecasts)


def forecast_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current-forecast table: the most recently updated forecast per facility and hour."""
    t = forecast_table(spark, work_path(spark, "forecast_latest"))
    merge_forecasts(t, Tables(spark, root).forecast_metrics, "forecast_metrics")
    return t.read()


FORECAST_LATEST_UPSERT_SQL = """
SELECT region, facility_id, forecast_timestamp, last_update_date, forecast_value_a, forecast_value_b,
       actual_value_a, actual_value_b
FROM (SELECT *, row_number() OVER (PARTITION BY facility_id, forecast_timestamp
                                   ORDER BY last_update_date DESC NULLS LAST, region DESC NULLS LAST,
                                            forecast_value_a DESC NULLS LAST, forecast_value_b DESC NULLS LAST,
                                            actual_value_a DESC NULLS LAST, actual_value_b DESC NULLS LAST) AS rn
      FROM forecast_metrics)
WHERE rn = 1
"""


# ---- what an upsert replaces ----------------------------------------------------

CHANGE_VALUES = ("forecast_value_a", "forecast_value_b")


def forecast_changes(stored: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """The stored forecasts that a delivery replaces, as they were and as they
    become. A delivery may hold several daily batches (by the date of
    last_update_date, undated rows first); they count one after the other, so a
    delivery of a year gives the same changes as a delivery a day. A row is
    replaced only by a later update; the first row of a key replaces nothing."""
    d = delivery.select(*FORECAST_COLUMNS).withColumn("batch_date", F.to_date("last_update_date"))
    steps = latest_by(d, [*FORECAST_KEY, "batch_date"], FORECAST_ORDER).withColumn("_new", F.lit(True))
    if stored is not None:
        touched = relational.null_safe_join(stored.select(*FORECAST_COLUMNS), steps.select(*FORECAST_KEY).distinct(),
                                            FORECAST_KEY, "left_semi")
        steps = steps.unionByName(touched.select("*", F.lit(None).cast("date").alias("batch_date"), F.lit(False).alias("_new")))
    earlier = (Window.partitionBy(*FORECAST_KEY).orderBy("_new", F.col("batch_date").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    age = F.struct(F.col("last_update_date").isNotNull(), F.col("last_update_date"))
    old = F.max_by(F.struct("last_update_date", *CHANGE_VALUES), age).over(earlier)
    c = steps.withColumn("_old", old).filter(
        F.col("_new") & F.col("_old").isNotNull() & F.col("last_update_date").isNotNull()
        & F.coalesce(F.col("last_update_date") > F.col("_old.last_update_date"), F.lit(True)))
    return c.select(*FORECAST_KEY, "batch_date", F.col("_old.last_update_date").alias("old_update_date"),
                    F.col("last_update_date").alias("new_update_date"),
                    *[x for v in CHANGE_VALUES for x in (F.col(f"_old.{v}").alias(f"old_{v}"), F.col(v).alias(f"new_{v}"))])


def forecast_latest_changes(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of the current-forecast table: every stored forecast that a
    daily batch replaced, with its update times and values before and after."""
    t = forecast_table(spark, work_path(spark, "forecast_changes"))
    t.merge(Tables(spark, root).forecast_metrics, "forecast_metrics", record=forecast_changes)
    return t.changes()


FORECAST_LATEST_CHANGES_SQL = """
WITH b AS (SELECT *, CAST(last_update_date AS DATE) AS batch_date FROM forecast_metrics
           QUALIFY row_number() OVER (PARTITION BY facility_id, forecast_timestamp, batch_date
                                      ORDER BY last_update_date DESC NULLS LAST, region DESC NULLS LAST,
                                               forecast_value_a DESC NULLS LAST, forecast_value_b DESC NULLS LAST,
                                               actual_value_a DESC NULLS LAST, actual_value_b DESC NULLS LAST) = 1)
SELECT facility_id, forecast_timestamp, batch_date, lag(last_update_date) OVER w AS old_update_date,
       last_update_date AS new_update_date, lag(forecast_value_a) OVER w AS old_forecast_value_a,
       forecast_value_a AS new_forecast_value_a, lag(forecast_value_b) OVER w AS old_forecast_value_b,
       forecast_value_b AS new_forecast_value_b
FROM b WINDOW w AS (PARTITION BY facility_id, forecast_timestamp ORDER BY batch_date NULLS FIRST)
QUALIFY row_number() OVER w > 1
"""


# ---- approval per event -----------------------------------------------------

def approval_partials(status: DataFrame) -> DataFrame:
    return status.groupBy("event_id").agg(
        F.bool_or(F.coalesce(F.col("status") == "approved", F.lit(False))).alias("approved"),
        F.count(F.lit(1)).alias("n_status_rows"),
        F.array_sort(F.collect_set("status")).alias("statuses"))


def combine_approvals(u: DataFrame) -> DataFrame:
    return u.groupBy("event_id").agg(
        F.bool_or("approved").alias("approved"), F.sum("n_status_rows").alias("n_status_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("statuses")))).alias("statuses"))


def merge_statuses(table: KeyedTable, batch: DataFrame, batch_id: str) -> bool:
    """Fold status rows into one row per event id: approved when any row says
    exactly 'approved', with row and distinct-status counts."""
    return table.merge(approval_partials(batch), batch_id, combine_approvals)


def approval_view(stored: DataFrame) -> DataFrame:
    return stored.select("event_id", "approved", F.col("n_status_rows").cast("long"),
                         F.size("statuses").cast("long").alias("n_distinct_status"))


def event_approval_merge(spark: SparkSession, root: str) -> DataFrame:
    """One row per quality event id recording whether any review approved it."""
    t = KeyedTable(spark, work_path(spark, "event_approval"), ["event_id"], combine_approvals)
    merge_statuses(t, Tables(spark, root).event_status, "event_status")
    return approval_view(t.read())


EVENT_APPROVAL_MERGE_SQL = """
SELECT event_id, COALESCE(bool_or(status = 'approved'), false) AS approved, COUNT(*) AS n_status_rows,
       COUNT(DISTINCT status) AS n_distinct_status
FROM event_status GROUP BY 1
"""


# ---- process runs -----------------------------------------------------------

def run_partials(perf: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_reports")]
    for h in HOURS:
        aggs += [F.sum(h).alias(f"{h}_sum"), F.count(h).alias(f"{h}_n")]
    return perf.groupBy(*RUN_KEY).agg(*aggs)


def combine_runs(u: DataFrame) -> DataFrame:
    aggs = [F.sum("n_reports").alias("n_reports")]
    for h in HOURS:
        aggs += [F.sum(f"{h}_sum").alias(f"{h}_sum"), F.sum(f"{h}_n").alias(f"{h}_n")]
    return u.groupBy(*RUN_KEY).agg(*aggs)


def merge_runs(table: KeyedTable, batch: DataFrame, batch_id: str) -> bool:
    """Fold reported runs into one row per run key (nulls equal), keeping sums
    and counts so the means stay exact across batches."""
    return table.merge(run_partials(batch), batch_id, combine_runs)


def run_view(stored: DataFrame) -> DataFrame:
    return stored.select(*RUN_KEY, F.col("n_reports").cast("long"),
                         *[F.try_divide(F.col(f"{h}_sum"), F.col(f"{h}_n")).alias(h) for h in HOURS])


def performance_run_merge(spark: SparkSession, root: str) -> DataFrame:
    """One row per reported process run, averaging repeated reports as they arrive."""
    t = KeyedTable(spark, work_path(spark, "performance_runs"), RUN_KEY, combine_runs)
    merge_runs(t, Tables(spark, root).performance_log, "performance_log")
    return run_view(t.read())


PERFORMANCE_RUN_MERGE_SQL = f"""
SELECT {', '.join(RUN_KEY)}, COUNT(*) AS n_reports, {', '.join(f'AVG({h}) AS {h}' for h in HOURS)}
FROM performance_log GROUP BY {', '.join(RUN_KEY)}
"""
