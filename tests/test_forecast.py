"""The incident report over hand-made facility-days."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import forecast

DAY, NEXT = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def test_pairs_of_one_day_are_made_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(forecast, "REPORT_ROWS_PER_TASK", 100)
    daily = spark.createDataFrame(
        [(r, f, d, 1.0, 2.0, "Aligned", "Aligned") for r, f, d in (("R", "A", DAY), (None, "A", DAY), ("R", "A", NEXT), ("R", "B", DAY), ("R", None, DAY))],
        "region string, facility_id string, forecast_date date, forecast_a_pct_diff double, forecast_b_pct_diff double, "
        "forecast_a_alignment_status string, forecast_b_alignment_status string")
    runs = spark.createDataFrame([("A", DAY, 5, 1.0)] * 40 + [("B", DAY, 6, None)] * 2 + [(None, DAY, 7, 1.0)],
                                 "facility_id string, event_date date, total_downtime_minutes long, total_hours double")
    incidents = spark.createDataFrame([("A", DAY, i % 3) for i in range(30)] + [("A", NEXT, None), ("A", NEXT, 9), (None, DAY, 1)],
                                      "facility_id string, incident_date date, affected_units long")
    rows = forecast.incident_report(daily, runs, incidents).withColumn("task", F.spark_partition_id()).collect()
    got = Counter((r.region, r.facility_id, r.forecast_date, r.total_downtime_minutes, r.affected_units) for r in rows)
    want = {(r, "A", DAY, 5, u): 400 for r in ("R", None) for u in range(3)}
    want |= {("R", "A", NEXT, None, None): 1, ("R", "A", NEXT, None, 9): 1, ("R", "B", DAY, 6, None): 2, ("R", None, DAY, None, None): 1}
    assert got == want
    assert max(Counter(r.task for r in rows).values()) < 800  # of 2406
