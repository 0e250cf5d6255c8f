"""Outages and the weekly review over hand-made rows."""

import datetime as dt

from tessera.plans import operations
from tessera.sources.tables import SCHEMAS


def test_outages_join_what_overlaps_or_touches(spark):
    at = lambda d, h: dt.datetime(2025, 1, d, h)
    # a long event over the end of the month holds a short one; the next touches it
    spans = [(at(30, 0), dt.datetime(2025, 2, 2), "a"), (at(30, 5), at(30, 6), None), (dt.datetime(2025, 2, 2), dt.datetime(2025, 2, 3), "b"),
             (at(10, 1), at(10, 2), "a"), (at(10, 3), at(10, 4), "a"), (at(10, 3), at(10, 4), "a"), (at(11, 4), at(11, 4), "a"), (at(12, 4), None, "a")]
    rows = [("F", path, "f", None, "d", s, e, float(i)) for i, (s, e, path) in enumerate(spans)]
    got = operations.outages(spark.createDataFrame(rows, SCHEMAS["buffer_events"])).collect()
    assert {(r.outage_start, r.outage_end, r.outage_minutes, r.n_events, r.n_paths) for r in got} == {
        (at(10, 1), at(10, 2), 60.0, 1, 1), (at(10, 3), at(10, 4), 60.0, 1, 1), (at(30, 0), dt.datetime(2025, 2, 3), 4 * 1440.0, 3, 2)}


def test_leading_cause_ties_and_missing_values(spark):
    day = lambda d: dt.date(2025, 1, d)
    rows = [("S", day(6), "b", 1.0), ("S", day(12), "b", None), ("S", day(7), "a", 0.1 + 0.2), ("S", day(8), "a", 0.7), ("S", day(8), None, 9.0),
            ("S", day(13), "c", None), (None, day(6), "a", 1.0), ("S", dt.date(2024, 12, 31), "a", 1.0), ("S", day(1), "z", 0.5)]
    df = spark.createDataFrame(rows, "site string, start_date date, root_cause string, metric_a_bps double")
    got = {(str(r.week_start), r.top_root_cause) for r in operations.leading_causes(df).collect()}
    assert got == {("2025-01-06", "a"), ("2025-01-13", "c"), ("2024-12-30", "z")}


def test_review_keeps_gaps_null(spark):
    a = spark.createDataFrame([("F", "w1", 1.0), ("G", "w1", None)], "facility_id string, week_start string, volume double")
    rest = [spark.createDataFrame([("F", "w2", 3)], f"facility_id string, week_start string, {c} int") for c in operations.REVIEW[1:]]
    got = {(r.facility_id, r.week_start): tuple(r)[2:] for r in operations.week_review([a, *rest]).collect()}
    assert got == {("F", "w1"): (1.0, *[None] * 6), ("G", "w1"): (None,) * 7, ("F", "w2"): (None, *[3] * 6)}
