"""Compare a job's DataFrame with the same result stated in SQL and run by DuckDB
over the same Parquet tables."""

from __future__ import annotations

import importlib
import decimal
import math
import os
import pkgutil

import duckdb

import tessera.plans
import tessera.sources
import tessera.streaming


def sql_pairs():
    """(name, job, sql) for every job in the library that has a NAME_SQL constant."""
    out = []
    mods = []
    for pkg in (tessera.plans, tessera.sources, tessera.streaming):
        for m in pkgutil.iter_modules(pkg.__path__):
            mods.append(f"{pkg.__name__}.{m.name}")
    for name in mods:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                name = attr[:-4].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    out.append((name, fn, getattr(mod, attr)))
    return sorted(out, key=lambda t: t[0])


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6g}") for v in row)


def close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def compare(spark_df, sql: str, con) -> list[str]:
    """Problems found (empty when the results agree as bags of rows)."""
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    problems = []
    if got_cols != want_cols:
        problems.append(f"columns {got_cols} != {want_cols}")
        return problems
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
        return problems
    bad = [(x, y) for x, y in zip(g, w) if not all(close(p, q) for p, q in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. {bad[0][0]} vs {bad[0][1]}")
    return problems
