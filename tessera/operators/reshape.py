"""Pivoting, unpivoting and encodings."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators import relational, stats
from tessera.functions.numeric import col


def pivot_sum(df: DataFrame, ids: Sequence[str], names: str, value: str, domain: Sequence,
              fill=0, agg: Callable[[Column], Column] = F.sum, prefix: str = "") -> DataFrame:
    """Wide table: one column per value of `names` in `domain` order, holding
    agg(value); duplicate cells combine, gaps take `fill`. The domain is passed
    in, so the plan needs no extra job to discover it."""
    wide = df.groupBy(*ids).pivot(names, list(domain)).agg(agg(F.col(value)))
    renamed = wide.select(*ids, *[F.col(f"`{d}`").alias(f"{prefix}{d}") for d in domain])
    if fill is not None:
        renamed = renamed.fillna(fill, subset=[f"{prefix}{d}" for d in domain])
    return renamed


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str = "variable",
         value_name: str = "value") -> DataFrame:
    """Wide to long, keeping nulls."""
    return df.unpivot(list(ids), list(values), var_name, value_name)


def snake(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")


def one_hot(c: str | Column, domain: Sequence[str], prefix: str) -> list[Column]:
    """One boolean per domain value, true on an exact match; null gives all false."""
    c = col(c)
    return [F.coalesce(c == F.lit(v), F.lit(False)).alias(f"{prefix}{snake(v)}") for v in domain]


def recode(c: str | Column, mapping: dict) -> Column:
    """Replace listed values, keep all others (nulls stay null)."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    c = col(c)
    return F.coalesce(F.try_element_at(m, c), c)


def ordinal_encode(c: str | Column, mapping: dict) -> Column:
    """Label to a fixed integer; unmapped values and null give null."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, col(c))


def quantile_bins(df: DataFrame, c: str, labels: Sequence[str], out: str) -> DataFrame:
    """Right-closed bins at equally spaced quantiles (linear interpolation) of
    the non-null values; the first bin is closed on both sides, so ties with an
    edge share the lower bin. Labels go from low to high."""
    k = len(labels)
    probs = [i / k for i in range(1, k)]
    edge_names = [f"_edge{i}" for i in range(len(probs))]
    edges = stats.exact_quantiles(df, c, probs, names=edge_names).drop("n") if probs else None
    expr = None
    for i, lab in enumerate(labels[:-1]):
        cond = F.col(c) <= F.col(edge_names[i])
        expr = F.when(cond, lab) if expr is None else expr.when(cond, lab)
    expr = (expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1]))
    with_edges = relational.attach_row(df, edges) if edges is not None else df
    return with_edges.withColumn(out, F.when(F.col(c).isNotNull(), expr)).drop(*edge_names)


def metric_rows(df: DataFrame, keys: Sequence[str], catalogue: Sequence[dict],
                value_name: str = "metric_value") -> DataFrame:
    """One output row per non-null metric of each input row, tagged with the
    catalogue's descriptive fields, in a single generator pass over `df`.

    Each catalogue entry maps field names to literals plus 'value', a Column."""
    fields = [k for k in catalogue[0] if k != "value"]
    structs = [F.struct(*[F.lit(e[f]).alias(f) for f in fields], e["value"].alias(value_name))
               for e in catalogue]
    return (df.select(*keys, F.inline(F.array(*structs)))
            .filter(F.col(value_name).isNotNull()))
