"""Global numbering, box statistics, pivots and means on tables made for the test."""

from pyspark.sql import functions as F

from tessera.functions.numeric import mean_round_even
from tessera.operators.ordered import category_codes, number_rows
from tessera.operators.stats import box_stats
from tessera.plans.sites import week_pivot


def test_numbers_are_complete_with_columns_outside_the_order(spark):
    n = 1_000_000
    df = spark.range(n).select(F.xxhash64("id").alias("k"), F.sha1(F.col("id").cast("string")).alias("extra"))
    out = number_rows(df, [F.col("k")], partitions=16)
    low, high, distinct = out.agg(F.min("row_num"), F.max("row_num"), F.count_distinct("row_num")).first()
    assert (low, high, distinct) == (1, n, n)
    codes = category_codes(df, "extra")
    assert codes.agg(F.count_distinct("code"), F.max("code")).first() == (n, n - 1)


def test_box_statistics_keep_the_null_group(spark):
    df = spark.createDataFrame([(g, float(v)) for g in ("a", None) for v in (1, 2, 3, 4, 100)], "g string, v double")
    got = {r.g: (r.median, r.n_outliers) for r in box_stats(df, "v", ["g"]).collect()}
    assert got == {"a": (3.0, 1), None: (3.0, 1)}


def test_any_number_of_weeks_pivots(spark):
    df = spark.range(60).select(F.lit("s").alias("site"), F.col("id").cast("int").alias("week_number"), F.lit(1.0).alias("metric_b_value"))
    assert len(week_pivot(df).columns) == 61


def test_means_use_all_decimals(spark):
    df = spark.createDataFrame([(0.124999999,), (0.125000003,)], "v double")
    assert df.agg(mean_round_even("v", 2)).first()[0] == 0.13
