"""The scorecard over hand-made facility-days."""

import datetime as dt

from tessera.plans import scorecard

SCHEMA = ("facility_id string, date date, week_number int, year int, region string, "
          + ", ".join(f"metric_{m}_bps double" for m in scorecard.METRICS)
          + ", total_bps double, total_buffer_hours double, total_event_units long")
DAY = dt.date(2025, 3, 4)


def test_rows_and_numbers(spark):
    days = [("FAC001", DAY, 10, 2025, "C1", 1.0, 2.0, 3.0, 4.0, 5.0, 15.0, 1.5, 7),
            ("FAC009", DAY - dt.timedelta(1), 10, 2025, "R", *[None] * 6, 2.5, None)]
    sla = spark.createDataFrame([("FAC001", "ProcessB", 120), ("FAC001", "ProcessA", 90)],
                                "facility_id string, process_type string, sla_minutes int")
    rows = scorecard.scorecard(spark.createDataFrame(days, SCHEMA), sla).orderBy("row_num").collect()
    # metrics without a value have no row
    assert [r.row_num for r in rows] == list(range(1, 12 + 6 + 2 + 1))
    # speed, then service targets, quality and cost; within a metric by date
    assert [(r.metric, r.facility_id, r.metric_value) for r in rows[:5]] == [
        (f"Performance Metric {m}", "FAC001", float(i + 1)) for i, m in enumerate("ABCDE")]
    assert [(r.metric, r.process_type, r.unit, r.metric_value) for r in rows[5:8]] == [
        ("SLA - ProcessA", "ProcessA", "mins", 90.0), ("SLA - ProcessB", "ProcessB", "mins", 120.0), ("Quality Events", None, "DPMO", 7.0)]
    cost = rows[8:]
    assert {r.subcategory for r in cost} == {"Cost"} and [r.metric_value for r in cost] == [2.5, 1.5] * 6
    assert {r.unit for r in cost if r.metric == "Buffer Management"} == {"%"}
