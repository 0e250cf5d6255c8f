"""Filters, joins, aggregates, sorts and set operations that need more than one
DataFrame call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import col


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """`df` with the columns of the single-row `one_row` (a global aggregate)
    added to every row. The row is a scalar subquery that Spark computes once
    and reads as a constant: no join, no shuffle of `df`."""
    row = one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("_row")).scalar()
    return df.withColumns({c: row[c] for c in one_row.columns})


def not_in(c: str | Column, values: Sequence) -> Column:
    """Negated membership that keeps nulls (a null is not in the list)."""
    return ~F.coalesce(col(c).isin(*values), F.lit(False))


def value_counts(df: DataFrame, c: str, name: str = "n_rows", drop_null: bool = True) -> DataFrame:
    out = df.groupBy(c).agg(F.count(F.lit(1)).alias(name))
    return out.filter(F.col(c).isNotNull()) if drop_null else out


def n_distinct_with_null(c: str | Column) -> Column:
    """Exact distinct count in which a null counts as one more value."""
    c = col(c)
    return F.count_distinct(c) + F.max(c.isNull().cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in `order` with their rank 1..k. Planned as a
    TakeOrderedAndProject: each task keeps its own k best, one task merges them."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def arg_max(df: DataFrame, key: str, value: Column, value_name: str) -> DataFrame:
    """The key with the largest value, ties by the smallest key, as one row."""
    return (df.orderBy(value.desc(), F.col(key).asc()).limit(1)
            .select(key, value.alias(value_name)))


def most_common(df: DataFrame, c: str, name: str = "n_rows") -> DataFrame:
    """Most frequent non-null value, ties by the smallest value, with its count."""
    counts = value_counts(df, c, name)
    return counts.orderBy(F.col(name).desc(), F.col(c).asc()).limit(1)


def expand_counts(df: DataFrame, count_col: str, index: str = "_copy", chunk: int = 100_000) -> DataFrame:
    """Repeat each row `count_col` times, adding a 0-based copy index. Rows are
    first cut into chunks of copies, which are spread over tasks, so one hot
    group of copies is not rebuilt by a single task."""
    chunks = df.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col(count_col) - 1) / chunk))))
    first = F.col("_chunk") * chunk
    return (chunks.repartition(F.col("_chunk"), F.xxhash64(*[c for c in df.columns if c != count_col]))
            .withColumn(index, F.explode(F.sequence(first, F.least(first + chunk, F.col(count_col)) - 1)))
            .drop("_chunk"))


def flag_repeats(df: DataFrame, flag: str = "is_repeat") -> DataFrame:
    """Every row, plus a flag that is true for each exact repeat after the first
    copy. Copies are counted with one aggregation, not a window over the group."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    return (expand_counts(counted, "_k")
            .select(*cols, (F.col("_copy") > 0).alias(flag)))


def unexpected_values(df: DataFrame, c: str, allowed: Sequence, name: str = "n_rows") -> DataFrame:
    """Distinct values outside an allowed list (null included) with their counts."""
    return (df.filter(not_in(c, allowed)).groupBy(c).agg(F.count(F.lit(1)).alias(name)))


def semi_join(df: DataFrame, other: DataFrame, on, anti: bool = False) -> DataFrame:
    return df.join(other, on, "left_anti" if anti else "left_semi")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where a missing key equals itself; keys appear once,
    and rows that only the right side has keep theirs in a right or full join."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = e if cond is None else cond & e
    j = left.join(r, cond, how)
    if how.replace("_", "").removesuffix("outer") in ("right", "full"):
        j = j.withColumns({k: F.coalesce(k, f"_r_{k}") for k in keys})
    return j.drop(*[f"_r_{k}" for k in keys])
