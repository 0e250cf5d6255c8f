"""Jobs that compare a period or a delivery with the one before, over hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import numeric as nm
from tessera.functions import text as tx
from tessera.operators import relational
from tessera.plans import restatement, scorecard, sites
from tessera.session import work_path
from tessera.sources.report import publish
from tessera.sources.tables import SCHEMAS
from tessera.streaming import merges


def day(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H") if " " in text else dt.date.fromisoformat(text)


def test_weekly_change_needs_the_week_before(spark):
    rows = [("F", "r", day("2025-12-22"), 4.0), ("F", "r", day("2025-12-31"), 1.0), ("F", "r", day("2026-01-02"), None),
            ("F", "r", day("2026-01-12"), 5.0), ("F", None, day("2025-12-30"), 2.0), ("F", "r", day("2026-01-20"), None)]
    df = spark.createDataFrame(rows, "facility_id string, region_code string, date date, total_buffer_hours double")
    got = {(r.region_code, str(r.week_start)): (r.week_number, r.total_buffer_hours, r.change_hours)
           for r in scorecard.buffer_weeks(df).collect()}
    assert got == {("r", "2025-12-22"): (52, 4.0, None), ("r", "2025-12-29"): (1, 1.0, -3.0), ("r", "2026-01-12"): (3, 5.0, None),
                   ("r", "2026-01-19"): (4, None, None), (None, "2025-12-29"): (1, 2.0, None)}


def test_target_attainment_counts_unmeasured_runs_apart(spark):
    runs = [("F1", "P", 90), ("F1", "P", 91), ("F1", "P", None), ("F1", "P", -5), ("F1", "p", 1), ("F2", "P", None)]
    df = spark.createDataFrame([(*r, day("2025-01-05")) for r in runs],
                               "facility_id string, process_area string, total_downtime_minutes long, event_date date")
    sla = spark.createDataFrame([("F1", "P", 90), ("F2", "P", 90)], "facility_id string, process_type string, sla_minutes int")
    got = {r.facility_id: (r.n_runs, r.n_within, r.n_unmeasured, r.pct_within) for r in scorecard.target_attainment(df, sla).collect()}
    assert got == {"F1": (2, 1, 2, 50.0), "F2": (0, 0, 1, None)}


def test_restated_figures_keep_keys_of_both_sides(spark):
    schema = "country_code string, facility_id string, snapshot_date string, avg_volume double, total_bps double"
    old = spark.createDataFrame([("C1", "F1", "d", 1.0, 2.0), (None, "F2", "d", 3.0, 4.0), ("C1", "F4", "d", 7.0, 7.0)], schema)
    new = spark.createDataFrame([("C1", "F1", "d", 5.0, 2.0), (None, "F2", "d", 3.0, 4.0), (None, "F3", "d", 6.0, None)], schema)
    got = sorted((tuple(r) for r in restatement.restated(old, new).collect()), key=lambda r: r[1])
    assert got == [("C1", "F1", "d", 1.0, 5.0, 2.0, 2.0), (None, "F2", "d", 3.0, 3.0, 4.0, 4.0),
                   (None, "F3", "d", None, 6.0, None, None), ("C1", "F4", "d", 7.0, None, 7.0, None)]


@pytest.mark.parametrize("how", ["right", "full_outer"])
def test_outer_null_safe_join_keeps_right_keys(spark, how):
    a, b = spark.createDataFrame([(1, "x")], "k int, l string"), spark.createDataFrame([(2, "y"), (None, "z")], "k int, r string")
    got = {(r.k, r.r) for r in relational.null_safe_join(a, b, ["k"], how).collect() if r.r}
    assert got == {(2, "y"), (None, "z")}


def test_percent_labels(spark):
    values = [0.918, 1.04, -0.034, -0.004, None, 0.285, 0.125, 0.135]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(tx.percent_label("v"))
    assert [r[0] for r in df.collect()] == ["92%", "104%", "-3%", "0%", None, "28%", "12%", "14%"]


def test_percentages_are_rounded_once(spark):
    df = spark.createDataFrame([(302.51, 300.99), (1.0, 0.0), (2e24, 1e24), (100.125, 100.0)], "a double, b double")
    got = [r[0] for r in df.select(nm.exact_pct_change_round_even("a", "b")).collect()]
    assert got == [0.51, None, 100.0, 0.12]
    assert df.agg(nm.mean_round_even("a", 2)).first()[0] == pytest.approx(5e23)


def test_site_rate_tables(spark):
    raw = spark.createDataFrame([("S", "r1", "2025-W02", 0.1), ("S", "r1", "2025-W02", 0.2), ("S", "r2", "2025-W10", 0.6),
                                 ("S", "r2", "2024-W50", None), ("T", "r1", "2025-W10", -0.004)],
                                "site string, region string, week string, yoy_change double")
    tables = sites.site_rate_tables(raw)
    wide = tables["wide"]
    assert wide.columns == ["site", "2024-W50", "2025-W02", "2025-W10"]
    assert {tuple(r) for r in wide.collect()} == {("S", None, "15%", "60%"), ("T", None, None, "0%")}
    assert {(r.site, r.site_rate_label) for r in tables["total"].collect()} == {("S", "30%"), ("T", "0%")}


def test_published_reports_name_their_folders(spark):
    folder = work_path(spark, "test_publish")
    row = publish(folder, {"one": spark.range(3)}).first()
    assert spark.read.parquet(row.path).count() == row.n_rows == 3 and row.path == f"{folder}/one"


def forecasts(spark, rows):
    full = [("r", "F", day("2025-03-01 05"), day(u) if u else None, float(v), 0.0, None, None) for u, v in rows]
    return spark.createDataFrame(full, SCHEMAS["forecast_metrics"])


ROWS = [(None, 1), ("2025-03-01 01", 2), ("2025-03-01 03", 3), ("2025-03-02 01", 4), ("2025-03-05 01", 5)]
CHANGES = [("2025-03-01", 1.0, 3.0), ("2025-03-02", 3.0, 4.0), ("2025-03-05", 4.0, 5.0)]


@pytest.mark.parametrize("deliveries", [[ROWS], [ROWS[:1], ROWS[1:3], ROWS[3:4], ROWS[4:]], [ROWS[:3], ROWS[3:]]])
def test_upsert_changes_are_recorded_once(spark, deliveries):
    t = merges.forecast_table(spark, work_path(spark, "test_changes"))
    for i, rows in enumerate(deliveries):
        for _ in range(2):  # each delivery comes twice
            t.merge(forecasts(spark, rows), f"d{i}", record=merges.forecast_changes)
    got = sorted((str(r.batch_date), r.old_forecast_value_a, r.new_forecast_value_a) for r in t.changes().collect())
    assert got == CHANGES
    # rows that come late replace nothing
    t.merge(forecasts(spark, ROWS[:4]), "late", record=merges.forecast_changes)
    assert t.changes().count() == 3 and t.read().first().forecast_value_a == 5.0
