"""Profiling and data-quality operators. Each makes one pass over the table;
per-column results come back as long tables (one row per column)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import relational
from tessera.operators.stats import exact_quantiles

#: Average number of rows that one task compares when repeats are counted.
ROWS_PER_TASK = 500_000


def is_missing(c: str, dtype: T.DataType) -> Column:
    """Null, or NaN for floating columns."""
    e = F.col(c).isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        e = e | F.isnan(F.col(c))
    return e


def shape(df: DataFrame) -> DataFrame:
    n_cols = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(n_cols).cast("int").alias("n_columns"),
        (F.col("n_rows") * n_cols).cast("long").alias("n_cells"))


def column_profile(df: DataFrame) -> DataFrame:
    """Name, 1-based position, type and non-null count of every column."""
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_c{i}").cast("long").alias("non_null"),
                        F.col("_n").cast("long").alias("n_rows"))
               for i, f in enumerate(fields)]
    return one.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing-value count (null, or NaN in floating columns) and flag per column."""
    fields = df.schema.fields
    one = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").cast("long").alias("null_count"),
                        (F.col(f"_m{i}") > 0).alias("has_nulls")) for i, f in enumerate(fields)]
    return one.select(F.inline(F.array(*structs)))


def any_missing(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    e = F.lit(False)
    for f in fields:
        e = e | is_missing(f.name, f.dataType)
    return e


def rows_with_nulls(df: DataFrame) -> DataFrame:
    return df.filter(any_missing(df))


def dropna_impact(df: DataFrame) -> DataFrame:
    """Share of rows lost by dropping rows with a missing value, against the
    share of columns lost by dropping columns with one."""
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(any_missing(df)).alias("bad_rows"),
                 *[F.max(is_missing(f.name, f.dataType).cast("int")).alias(f"_m{i}") for i, f in enumerate(fields)])
    bad_cols = sum((F.coalesce(F.col(f"_m{i}"), F.lit(0)) for i in range(len(fields))), F.lit(0))
    n_cols = len(fields)
    return one.select(
        F.col("n_rows").cast("long"), F.lit(n_cols).cast("int").alias("n_columns"),
        F.col("bad_rows").cast("long"), bad_cols.cast("int").alias("bad_columns"),
        F.try_divide(F.col("bad_rows") * 100.0, F.col("n_rows")).alias("rows_lost_pct"),
        F.try_divide(bad_cols * 100.0, F.lit(n_cols)).alias("columns_lost_pct"))


def duplicate_report(df: DataFrame) -> DataFrame:
    """Rows before and after removing exact repeats, and how many rows repeat.

    Most rows are distinct, so counting them where they are read would keep whole
    files in memory. They are dealt by their hash first, to as many tasks as the
    table needs; copies of a row meet in one task, which keeps one of them."""
    tasks = df.count() // ROWS_PER_TASK + df.sparkSession.sparkContext.defaultParallelism
    slices = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(16 * tasks)))
    per_row = slices.repartition(tasks, "_slice").groupBy("_slice", *df.columns).agg(F.count(F.lit(1)).alias("_k"))
    return per_row.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.count_if(F.col("_k") > 1).cast("long").alias("repeated_groups"))


def drop_null_columns(df: DataFrame) -> DataFrame:
    """The table without every column holding a missing value. The column list
    depends on the data, so one aggregation (one row) runs first."""
    fields = df.schema.fields
    flags = df.agg(*[F.max(is_missing(f.name, f.dataType).cast("int")).alias(f"_m{i}")
                     for i, f in enumerate(fields)]).first()
    keep = [f.name for i, f in enumerate(fields) if not flags[f"_m{i}"]]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def numeric_describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                 F.col(c).cast("double").alias("v")) for c in cols])))
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"], ["q25", "q50", "q75"])
    m = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    return (m.join(q.drop("n"), "column_name", "left")
            .select("column_name", F.col("count").cast("long"), "mean", "std", "min", "q25", "q50", "q75", "max"))


def text_describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties by the smallest value in
    binary order) and its frequency per text column."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
                                        for c in cols])))
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("k"))
    nn = counts.filter(F.col("v").isNotNull())
    top = nn.groupBy("column_name").agg(
        F.sum("k").alias("count"), F.count(F.lit(1)).alias("n_distinct"),
        F.min_by(F.struct((-F.col("k")).alias("nk"), F.col("v").alias("v")),
                 F.struct((-F.col("k")).alias("nk"), F.col("v").alias("v"))).alias("_t"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(top, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.col("_t.v").alias("top"), (-F.col("_t.nk")).cast("long").alias("freq")))


def trim_outliers(df: DataFrame, cols: Sequence[str], lo: float = 0.025, hi: float = 0.975) -> DataFrame:
    """Rows with every listed column inside its own [lo, hi] quantile bounds,
    all bounds taken from the untrimmed table. The columns are ranked together
    in one pass (long form, one group per column)."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("_col"), F.col(c).cast("double").alias("_v"))
                                        for i, c in enumerate(cols)])))
    q = exact_quantiles(long, "_v", [lo, hi], ["_col"], ["_lo", "_hi"])
    bounds = q.agg(*[F.max(F.when(F.col("_col") == i, F.col(e))).alias(f"{e}{i}")
                     for i in range(len(cols)) for e in ("_lo", "_hi")])
    cond = F.lit(True)
    for i, c in enumerate(cols):
        cond = cond & F.col(c).between(F.col(f"_lo{i}"), F.col(f"_hi{i}"))
    return (relational.attach_row(df, bounds).filter(cond)
            .drop(*[f"{e}{i}" for i in range(len(cols)) for e in ("_lo", "_hi")]))
