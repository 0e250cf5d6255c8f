"""Column-set operators: names, dropping, sentinels, missing-value masks,
appending by name, domain ordering, wide pivots and splitting text columns.

All are single plan steps (a projection, a filter, a union or one
aggregation) that keep the rows distributed as they are."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.profile import is_missing


def drop_columns(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """`df` without `cols`. Absent names are ignored unless `strict`, which
    raises on the first absent one."""
    if strict:
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise ValueError(f"columns not found: {missing}")
    return df.drop(*cols)


def set_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def lowercase_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def repair_names(df: DataFrame, prefix: str = "temp_col_") -> DataFrame:
    """Blank names, and the `_cN` names Spark's CSV reader gives blank headers,
    become prefix1..prefixK in order of position."""
    out, k = [], 0
    for c in df.columns:
        if not c.strip() or (c.startswith("_c") and c[2:].isdigit()):
            k += 1
            out.append(f"{prefix}{k}")
        else:
            out.append(c)
    return df.toDF(*out)


def drop_sentinel(df: DataFrame, cols: Sequence[str], token: str = "null") -> DataFrame:
    """Drop rows where any listed column holds the text `token` (for example the
    word 'null' written into a file); real nulls are kept."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & ~F.col(c).eqNullSafe(F.lit(token))
    return df.filter(keep)


def skip_first(df: DataFrame, n: int, order: Sequence[Column], key: Sequence[str]) -> DataFrame:
    """All rows but the first `n` in `order` (a report preamble, say); `key`
    identifies a row. The n rows to skip are found by a top-k, not by sorting
    the whole table, and removed by an anti join against those n keys."""
    head = df.orderBy(*order, *[F.col(k) for k in key]).limit(n).select(*key)
    return df.join(F.broadcast(head), list(key), "left_anti")


def append_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Rows of all tables, matched by column name; a column missing from a
    table is null there. Duplicates are kept."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def null_mask(df: DataFrame) -> DataFrame:
    """Per cell, whether it is missing (null, or NaN in floating columns)."""
    return df.select(*[is_missing(f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no missing value in `subset` (all columns by default)."""
    fields = [f for f in df.schema.fields if subset is None or f.name in subset]
    bad = F.lit(False)
    for f in fields:
        bad = bad | is_missing(f.name, f.dataType)
    return df.filter(~bad)


def sum_numeric(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of every numeric column per group of `keys` (nulls skipped)."""
    nums = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in nums])


def domain_position(c: str | Column, domain: Sequence[str]) -> Column:
    """1-based position of the value in `domain`; values outside it give null,
    so they sort last in ascending order."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in domain]), c), F.lit(0))


def order_by_domain(df: DataFrame, c: str, domain: Sequence[str], *then: Column) -> DataFrame:
    """Sort by the position of `c` in `domain` (month or weekday names, say),
    unknown values last, then by `then`."""
    return df.orderBy(domain_position(c, domain).asc_nulls_last(), *then)


def pivot_wide(df: DataFrame, ids: Sequence[str], names: str, value: str, domain: Sequence,
               prefix: str = "", agg: Callable[[Column], Column] = F.first) -> DataFrame:
    """One column per value of `names` in `domain` order with no aggregation:
    each (ids, name) cell must hold at most one row, else ValueError. Gaps are
    null. The duplicate check is one aggregation whose answer is a single
    boolean."""
    dup = df.groupBy(*ids, names).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    if not dup.isEmpty():
        raise ValueError(f"more than one {value} for some ({', '.join(ids)}, {names}) cell")
    wide = df.groupBy(*ids).pivot(names, list(domain)).agg(agg(F.col(value)))
    return wide.select(*ids, *[F.col(f"`{d}`").alias(f"{prefix}{d}") for d in domain])


def separate(df: DataFrame, c: str, into: Sequence[str], sep: str = " ", keep: bool = False) -> DataFrame:
    """Split a text column on a regular-expression separator into the named
    columns; extra pieces are dropped and missing ones are null."""
    parts = F.split(F.col(c), sep)
    out = df.withColumns({name: F.get(parts, i) for i, name in enumerate(into)})
    return out if keep or c in into else out.drop(c)
