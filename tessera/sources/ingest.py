"""Idempotent ingestion of raw volume deliveries into a clean table partitioned
by load date, with invalid rows quarantined under a reason per broken rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.session import path_exists, work_path
from tessera.sources.tables import SCHEMAS, Tables

VOLUME_COLUMNS = ("facility_id", "volume_metric", "metric_date", "metric_type")
CLEAN_SCHEMA = SCHEMAS["volume_facts"] + ", load_date date"
#: Average number of new and stored rows that one task compares.
ROWS_PER_TASK = 500_000
QUARANTINE_SCHEMA = SCHEMAS["volume_facts"] + ", reasons array<string>, batch_id string"


def rule_failures(raw: DataFrame, known: DataFrame) -> DataFrame:
    """Every raw row with the array of rules it breaks (empty when valid)."""
    k = known.select(F.col("facility_id").alias("_known")).distinct()
    j = raw.join(k, raw["facility_id"] == k["_known"], "left")
    reasons = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_facility")),
        F.when(F.col("volume_metric").isNull(), F.lit("missing_volume")),
        F.when(F.col("volume_metric") < 0, F.lit("negative_volume")),
        F.when(F.col("metric_type").isNull(), F.lit("missing_metric_type")))
    return j.select(*VOLUME_COLUMNS, F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))


def new_rows(valid: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The distinct rows of `valid` that `existing` doesn't have, with their load_date.

    Both are exchanged once, by ranges of time, and compared where they meet: each
    task then holds few days, whose files it can write, and a day with a large
    share of the rows is split among several."""
    spark = valid.sparkSession
    rows, count = valid.select(*VOLUME_COLUMNS, F.lit(False).alias("_old")), valid.count()
    if existing is not None:
        # at most one row per calendar day, so the stored rows needn't move for this
        days = F.broadcast(valid.select(F.to_date("metric_date").alias("load_date")).distinct())
        stored = relational.null_safe_join(existing, days, ["load_date"], "left_semi")
        rows, count = rows.unionByName(stored.select(*VOLUME_COLUMNS, F.lit(True).alias("_old"))), count + existing.count()
    tasks = count // ROWS_PER_TASK + spark.sparkContext.defaultParallelism
    return (rows.repartitionByRange(tasks, "metric_date", "facility_id", "metric_type")
            .groupBy(*VOLUME_COLUMNS).agg(F.max("_old").alias("_old")).filter(~F.col("_old"))
            .select(*VOLUME_COLUMNS, F.to_date("metric_date").alias("load_date")))


def ingest_batch(spark: SparkSession, raw: DataFrame, facilities: DataFrame, target: str, batch_id: str) -> None:
    """Validate one delivery and add its new distinct valid rows to `target`.

    Quarantined rows go to `target/_quarantine` with their reasons and batch id
    (written once per batch id). New rows are those not already in the
    table, compared only against the load dates the batch touches, so re-running
    a batch, or delivering rows twice, adds nothing."""
    checked = rule_failures(raw, facilities)
    write_quarantine(checked, target, batch_id)
    # an append lists the table's files when it is planned and only adds new
    # ones, so the rows can be computed from the table being appended to
    existing = read_clean(spark, target) if path_exists(spark, f"{target}/data") else None
    new = new_rows(checked.filter(F.size("reasons") == 0), existing)
    new.write.mode("append").partitionBy("load_date").parquet(f"{target}/data")


def write_quarantine(checked: DataFrame, target: str, batch_id: str) -> None:
    """Write the rows of a checked delivery that break a rule to
    `target/_quarantine/batch_id=<id>`, once per delivery: a delivery whose
    rejects were committed before (the folder holds Spark's _SUCCESS marker)
    is skipped, and nothing already written is replaced."""
    folder = f"{target}/_quarantine/batch_id={batch_id}"
    spark = checked.sparkSession
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return
    checked.filter(F.size("reasons") > 0).write.mode("append").parquet(folder)


def read_clean(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{target}/data")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{target}/_quarantine")


def volume_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw volume delivery into a clean volume table, quarantining
    invalid rows and dropping exact repeats; safe to re-run."""
    t = Tables(spark, root)
    target = work_path(spark, "volume_ingest")
    ingest_batch(spark, t.volume_facts, t.facility_dim, target, "volume_facts")
    return read_clean(spark, target)


VOLUME_INGEST_SQL = """
SELECT DISTINCT v.facility_id, v.volume_metric, v.metric_date, v.metric_type, CAST(v.metric_date AS DATE) AS load_date
FROM volume_facts v
WHERE v.facility_id IN (SELECT facility_id FROM facility_dim) AND v.volume_metric IS NOT NULL
  AND v.volume_metric >= 0 AND v.metric_type IS NOT NULL
"""


def volume_ingest_rerun(spark: SparkSession, root: str) -> DataFrame:
    """The clean volume table after one delivery came twice and a second one
    brought repeated, corrected and new rows for days already loaded."""
    t = Tables(spark, root)
    target = work_path(spark, "volume_ingest_rerun")
    for name in ("volume_facts", "volume_facts", "volume_redelivery"):
        ingest_batch(spark, getattr(t, name), t.facility_dim, target, name)
    return read_clean(spark, target)


VOLUME_INGEST_RERUN_SQL = f"""
{VOLUME_INGEST_SQL} UNION {VOLUME_INGEST_SQL.replace("FROM volume_facts", "FROM volume_redelivery")}
"""


def volume_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The raw volume rows the ingestion sets aside, each with the rules it
    breaks (comma-separated, in rule order) and the delivery it came in;
    repeated bad rows stay repeated."""
    t = Tables(spark, root)
    target = work_path(spark, "volume_quarantine")
    write_quarantine(rule_failures(t.volume_facts, t.facility_dim), target, "volume_facts")
    q = read_quarantine(spark, target)
    return q.select(*VOLUME_COLUMNS, F.array_join("reasons", ",").alias("reasons"), "batch_id")


VOLUME_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT facility_id, volume_metric, metric_date, metric_type,
         concat_ws(',',
           CASE WHEN NOT EXISTS (SELECT 1 FROM facility_dim d WHERE d.facility_id = v.facility_id)
                THEN 'unknown_facility' END,
           CASE WHEN volume_metric IS NULL THEN 'missing_volume' END,
           CASE WHEN volume_metric < 0 THEN 'negative_volume' END,
           CASE WHEN metric_type IS NULL THEN 'missing_metric_type' END) AS reasons,
         'volume_facts' AS batch_id
  FROM volume_facts v)
WHERE reasons <> ''
"""
