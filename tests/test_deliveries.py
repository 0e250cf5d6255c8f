"""Deliveries that arrive twice or in parts, and a stream stopped at a bad moment."""

import os

from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources.ingest import ingest_batch, new_rows, read_clean
from tessera.sources.tables import SCHEMAS

ROWS = [("F1", 1.0, "2025-01-01 10:00:00", "a.b.c"), ("F1", 2.0, "2025-01-02 10:00:00", "a.b.c"), ("F1", 3.0, None, "a.b.c")]


def volumes(spark, rows):
    df = spark.createDataFrame(rows, "facility_id string, volume_metric double, t string, metric_type string")
    return df.select("facility_id", "volume_metric", F.col("t").cast("timestamp_ntz").alias("metric_date"), "metric_type")


def test_repeated_and_split_deliveries_add_nothing(spark):
    known = spark.createDataFrame([("F1", "x", "r", "C1", "h")], SCHEMAS["facility_dim"])
    target = work_path(spark, "deliveries")
    for batch, rows in (("one", ROWS), ("one", ROWS), ("two", ROWS[1:]), ("three", ROWS[:1] + [("F1", 4.0, "2025-01-01 11:00:00", "a.b.c")])):
        ingest_batch(spark, volumes(spark, rows), known, target, batch)
    kept = read_clean(spark, target)
    assert kept.count() == kept.select("volume_metric", "metric_date").distinct().count()
    assert kept.filter("metric_date is not null").count() == 3


def test_new_and_stored_rows_are_exchanged_once(spark):
    known = spark.createDataFrame([("F1", "x", "r", "C1", "h")], SCHEMAS["facility_dim"])
    target = work_path(spark, "deliveries")
    ingest_batch(spark, volumes(spark, ROWS), known, target, "one")
    added = new_rows(volumes(spark, ROWS + [("F1", 4.0, "2025-01-01 10:00:00", "a.b.c")] * 2), read_clean(spark, target))
    assert [(r.volume_metric, str(r.load_date)) for r in added.collect()] == [(4.0, "2025-01-01")]
    plan = added._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.count("Exchange hashpartitioning") == 1  # the distinct days of the delivery
    assert "SortMergeJoin" not in plan
