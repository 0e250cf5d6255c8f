"""Approximate figures, trend projection, samples and repeats over hand-made rows."""

import datetime as dt
import math
import re
from collections import Counter

import pytest

from tessera.operators import profile, relational
from tessera.plans import performance, volume
from tessera.sources.tables import SCHEMAS

SCORED = volume.SCORED_METRIC_TYPE


def test_daily_facilities_stay_near_the_true_number(spark):
    few, many = dt.datetime(2025, 3, 1, 23, 59), dt.datetime(2025, 3, 2)
    rows = [("A", 1.0, few, "t"), ("A", None, few, "t"), ("B", 1.0, few, None), (None, 1.0, few, "t"), ("A", 1.0, None, "t")]
    rows += [(f"F{i % 5000}", 1.0, many, "t") for i in range(10_000)]
    got = {r.date: (r.approx_facilities, r.n_rows) for r in volume.daily_facilities(spark.createDataFrame(rows, SCHEMAS["volume_facts"])).collect()}
    assert got[few.date()] == (2, 4) and got[None] == (1, 1)
    assert got[many.date()] == (pytest.approx(5000, rel=0.05), 10_000)


def test_quantiles_are_values_of_their_own_type(spark):
    day = dt.datetime(2025, 3, 1)
    rows = [("A", float(i), day, "t") for i in range(1, 1001)] + [("A", None, day, "t"), ("A", 7.0, day, None), ("A", None, day, "empty")]
    got = {r.metric_type: tuple(r)[1:] for r in volume.type_quantiles(spark.createDataFrame(rows, SCHEMAS["volume_facts"])).collect()}
    assert got == {"t": (1000, 500.0, 900.0, 990.0), None: (1, 7.0, 7.0, 7.0)}


def test_projection_follows_both_lines(spark):
    # 10 a day more until the end of June, 20 a day less from July on
    days = [dt.datetime(2025, 6, 1) + dt.timedelta(d) for d in range(60)]
    value = lambda d: 1000.0 + 10 * (d - days[0]).days if d < dt.datetime(2025, 7, 1) else 9000.0 - 20 * (d - dt.datetime(2025, 7, 1)).days
    rows = [("A", value(d) / 2, d, SCORED) for d in days for _ in range(2)] + [("A", 1e9, days[0], "other")]
    got = volume.trend_projection(spark.createDataFrame(rows, SCHEMAS["volume_facts"])).collect()
    recent = {r.date: r.projected_volume for r in got if r.fit == "recent"}
    assert min(recent) == dt.date(2025, 7, 1) and max(recent) == dt.date(2026, 12, 31) and len(recent) == 549
    assert recent[dt.date(2025, 7, 11)] == pytest.approx(8800) and recent[dt.date(2026, 7, 1)] == pytest.approx(9000 - 20 * 365)
    assert min(r.date for r in got if r.fit == "all") == dt.date(2025, 6, 1)


def test_samples_are_exact_in_size_and_repeatable(spark):
    df = spark.range(1000).selectExpr("id % 300 AS a", "IF(id % 7 = 0, NULL, id) AS b")
    take = lambda n, seed, parts: sorted(map(str, performance.sample_rows(df.repartition(parts), n, seed).collect()))
    assert take(50, 1, 2) == take(50, 1, 5) != take(50, 2, 2)
    assert len(take(50, 1, 2)) == 50 and len(take(5000, 1, 2)) == 1000


def test_repeated_rows_come_back_in_chunks(spark):
    df = spark.createDataFrame([("a", 1), ("b", 7), (None, 3)], "x string, k long")
    got = sorted((str(r.x), r._copy) for r in relational.expand_counts(df, "k", chunk=3).collect())
    assert got == [("None", i) for i in range(3)] + [("a", 0)] + [("b", i) for i in range(7)]
    flags = relational.flag_repeats(df.drop("k").unionByName(df.drop("k"))).groupBy("x").agg({"is_repeat": "count", "x": "max"})
    assert {r[1] for r in flags.collect()} == {2}


def test_repeats_are_counted_in_parts_that_follow_the_table(spark, monkeypatch):
    day = dt.datetime(2025, 3, 1)
    rows = [(f"F{i % 7}", float(i % 900), day, "t") for i in range(1000)]
    rows += [("F", 0.0, day, "t"), ("F", -0.0, day, "t"), (None, math.nan, day, None), (None, math.nan, day, None), (None, None, day, None)]
    df = spark.createDataFrame(rows, SCHEMAS["volume_facts"])
    monkeypatch.setattr(profile, "ROWS_PER_TASK", 10)
    got = profile.duplicate_report(df)
    copies = Counter(r[:2] for r in rows[:1000])
    assert tuple(got.first()) == (1005, len(copies) + 3, 1002 - len(copies), sum(n > 1 for n in copies.values()) + 2)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression .*, 1\d\d\b", plan)  # 1005 rows in tasks of 10
