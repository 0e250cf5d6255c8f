"""Column-set operators and the CSV reader on small tables built here, odd
rows included (nulls, NaN, blank headers, repeated cells, unknown values)."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import columns
from tessera.sources.csv import read_csv


@pytest.fixture
def small(spark):
    return spark.createDataFrame(
        [(1, "a", 1.5, "Mar"), (2, None, float("nan"), "Jan"), (3, "null", None, "Feb"), (4, "b", 2.0, "Smarch")],
        "id int, s string, x double, m string")


def test_names(spark, small):
    assert columns.drop_columns(small, ["x", "absent"]).columns == ["id", "s", "m"]
    with pytest.raises(ValueError):
        columns.drop_columns(small, ["absent"], strict=True)
    assert columns.set_names(small, ["A", "B", "C", "D"]).columns == ["A", "B", "C", "D"]
    assert columns.lowercase_names(small.toDF("ID", "S", "X", "M")).columns == ["id", "s", "x", "m"]
    assert columns.repair_names(small.toDF("id", " ", "_c2", "m")).columns == ["id", "temp_col_1", "temp_col_2", "m"]


def test_sentinel_and_missing(spark, small):
    assert sorted(r.id for r in columns.drop_sentinel(small, ["s"]).collect()) == [1, 2, 4]
    assert sorted(r.id for r in columns.drop_null_rows(small).collect()) == [1, 4]
    assert sorted(r.id for r in columns.drop_null_rows(small, ["s"]).collect()) == [1, 3, 4]
    m = columns.null_mask(small).collect()
    assert sum(r.x for r in m) == 2 and sum(r.s for r in m) == 1


def test_skip_first_and_domain_order(spark, small):
    assert sorted(r.id for r in columns.skip_first(small, 2, [F.col("id")], ["id"]).collect()) == [3, 4]
    months = ["Jan", "Feb", "Mar"]
    assert [r.m for r in columns.order_by_domain(small, "m", months).collect()] == ["Jan", "Feb", "Mar", "Smarch"]


def test_append_and_sum_numeric(spark, small):
    other = spark.createDataFrame([(9, 10)], "id int, extra int")
    both = columns.append_by_name([small, other])
    assert both.count() == 5 and both.columns == ["id", "s", "x", "m", "extra"]
    g = columns.sum_numeric(small.withColumn("k", F.lit("all")), ["k"]).collect()[0]
    assert g.id == 10 and math.isnan(g.x)


def test_pivot_wide_and_separate(spark):
    df = spark.createDataFrame([("s1", 1, 5.0), ("s1", 2, 6.0), ("s2", 2, 7.0)], "site string, w int, v double")
    wide = {r.site: r for r in columns.pivot_wide(df, ["site"], "w", "v", [1, 2, 10], prefix="w").collect()}
    assert (wide["s1"].w1, wide["s1"].w2, wide["s1"].w10) == (5.0, 6.0, None)
    assert (wide["s2"].w1, wide["s2"].w2) == (None, 7.0)
    with pytest.raises(ValueError):
        columns.pivot_wide(df.unionAll(df), ["site"], "w", "v", [1, 2])
    t = spark.createDataFrame([("2025-01-02 08:00:00",), ("2025-01-03",), (None,), ("a b c",)], "t string")
    rows = columns.separate(t, "t", ["date", "time"]).collect()
    assert [(r.date, r.time) for r in rows] == [("2025-01-02", "08:00:00"), ("2025-01-03", None), (None, None),
                                                ("a", "b")]


def test_read_csv_markers_and_types(spark, tmp_path):
    # a made-up export with several missing-value markers and broken cells
    p = tmp_path / "export.csv"
    p.write_text("id,amount,day,note\n1,12.5,2025-01-02,ok\n2,N/A,2025-13-01,NA\n3,#VALUE!,,x\n4, 7 ,2025-02-28,-\n")
    df = read_csv(spark, str(p), "id int, amount double, day date, note string", na_values=["-"])
    rows = {r.id: r for r in df.collect()}
    assert rows[1].amount == 12.5 and str(rows[1].day) == "2025-01-02" and rows[1].note == "ok"
    assert rows[2].amount is None and rows[2].day is None and rows[2].note is None
    assert rows[3].amount is None and rows[3].day is None
    assert rows[4].amount == 7.0 and rows[4].note is None
    raw = read_csv(spark, str(p), default_na=False)
    assert raw.filter(F.col("note") == "NA").count() == 1
