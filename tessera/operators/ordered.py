"""Order-dependent operators: global numbering, backfill, running totals, codes.

None of them runs a window without a partition key over a whole table. Global
order is built from a range partitioning plus small per-partition offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources.report import staged

# monotonically_increasing_id keeps the partition index above bit 33.
_POSITION_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "row_num",
                partitions: int | None = None) -> DataFrame:
    """Global ROW_NUMBER in `order` (1-based) without a single-task window.

    Rows are range-partitioned on the order keys, sorted inside each partition
    and written once with their partition and position. Each row's number is its
    position plus the row count of all earlier partitions, taken from the same
    table: planning the partitioning twice could place its bounds differently."""
    n = _partitions(df, partitions)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS)))
    ranged = staged(ranged, work_path(df.sparkSession, "numbered-rows"))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (ranged.join(offsets, "_pid")
            .withColumn(out, (F.col("_off") + F.col("_pos") + 1).cast("long"))
            .drop("_pid", "_pos", "_off"))


def backfill(df: DataFrame, c: str, order_col: str, out: str | None = None,
             bucket_width: int = 1_000_000) -> DataFrame:
    """A null takes the next non-null value in ascending `order_col` (a numeric
    line number); trailing nulls stay null.

    Work is split into buckets of `bucket_width` consecutive order values. Each
    bucket is filled on its own; nulls at a bucket's end take the first value of
    the nearest later bucket that has one, found on a table of one row per bucket."""
    out = out or f"filled_{c}"
    b = F.floor(F.col(order_col) / bucket_width)
    w = (Window.partitionBy("_bucket").orderBy(F.col(order_col).desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    inside = (df.withColumn("_bucket", b)
              .withColumn("_fill", F.last(F.col(c), ignorenulls=True).over(w)))
    firsts = (df.filter(F.col(c).isNotNull()).withColumn("_bucket", b)
              .groupBy("_bucket").agg(F.min_by(F.col(c), F.col(order_col)).alias("_first")))
    carry_w = (Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1))
    buckets = inside.select("_bucket").distinct()
    carry = (buckets.join(firsts, "_bucket", "left")
             .select("_bucket", F.last("_first", ignorenulls=True).over(carry_w).alias("_carry")))
    return (inside.join(carry, "_bucket", "left")
            .withColumn(out, F.coalesce(F.col("_fill"), F.col("_carry")))
            .drop("_bucket", "_fill", "_carry"))


def running_total(df: DataFrame, c: str, order: Sequence[Column], by: Sequence[str], out: str) -> DataFrame:
    """Cumulative sum of `c` within each `by` group in `order`."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(c).over(w))


def category_codes(df: DataFrame, c: str, code: str = "code") -> DataFrame:
    """One row per distinct value of `c`: its 0-based position among the sorted
    distinct non-null values (binary order), null coded -1."""
    distinct = df.select(c).distinct()
    known = number_rows(distinct.filter(F.col(c).isNotNull()), [F.col(c).asc()], "_rn")
    known = known.select(c, (F.col("_rn") - 1).cast("int").alias(code))
    unknown = distinct.filter(F.col(c).isNull()).select(c, F.lit(-1).alias(code))
    return known.unionByName(unknown)
