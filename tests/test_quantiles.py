"""The distributed exact quantiles equal Spark's single-buffer percentile on
tables built here: a hot group, groups of one value, repeated values, nulls in
values and in group keys, and more slices than values."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.stats import exact_quantiles

PROBS = [0.0, 0.025, 0.25, 0.5, 0.75, 0.975, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]
    rows += [("wide", rnd.uniform(-1e6, 1e6)) for _ in range(500)]
    rows += [("one", 4.5), ("two", 1.0), ("two", 2.0), ("nulls", None), ("nulls", 3.0), (None, 8.0), (None, 9.0)]
    rows += [("hot", None)] * 5
    return spark.createDataFrame(rows, "g string, v double").repartition(7)


def _close(a, b):
    return (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("partitions", ["3", "64"])
def test_grouped_matches_percentile(spark, values, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        names = [f"p{i}" for i in range(len(PROBS))]
        got = {r.g: r for r in exact_quantiles(values, "v", PROBS, ["g"], names).collect()}
        want = {r.g: r for r in values.filter(F.col("v").isNotNull()).groupBy("g").agg(
            F.count("v").alias("n"), F.percentile("v", PROBS).alias("q")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert set(got) == set(want)
    for g, w in want.items():
        assert got[g].n == w.n
        for i, nm in enumerate(names):
            assert _close(got[g][nm], w.q[i]), (g, nm, got[g][nm], w.q[i])


def test_whole_table(spark, values):
    r = exact_quantiles(values, "v", [0.5, 0.9], names=["med", "p90"]).collect()
    w = values.agg(F.percentile("v", [0.5, 0.9]).alias("q"), F.count("v").alias("n")).first()
    assert len(r) == 1 and r[0].n == w.n
    assert _close(r[0].med, w.q[0]) and _close(r[0].p90, w.q[1])


def test_empty_input(spark):
    e = spark.createDataFrame([], "v double")
    assert exact_quantiles(e, "v", [0.5]).collect() == []
