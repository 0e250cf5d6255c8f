"""Streaming and merge jobs give the batch result however the input is split
into deliveries, in whatever order they land, when a delivery is repeated and
when the query is stopped and restarted from its checkpoint between
deliveries."""

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans import scorecard
from tessera.session import work_path
from tessera.sources.tables import Tables
from tessera.streaming import merges
from tessera.streaming.keyed import KeyedTable


def parts(df: DataFrame, n: int) -> list[DataFrame]:
    """The rows of `df` dealt into n deliveries by a hash of the whole row."""
    h = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.filter(h == i) for i in range(n)]


def land(df: DataFrame, folder: str) -> None:
    df.coalesce(1).write.mode("append").parquet(folder)


def same_rows(a: DataFrame, b: DataFrame, keys=None) -> bool:
    """Equal as bags of rows. With `keys` (unique in both), rows are matched on
    them and doubles may differ by summation order (relative 1e-9)."""
    b = b.select(*a.columns)
    if keys is None:
        return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    if a.count() != b.count():
        return False
    j = a.alias("a").join(b.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "full")
    ok = F.lit(True)
    for f in a.schema.fields:
        if f.name in keys:
            continue
        x, y = F.col(f"a.{f.name}"), F.col(f"b.{f.name}")
        same = x.eqNullSafe(y)
        if f.dataType.typeName() == "double":
            same = same | (F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y), F.lit(1.0)))
        ok = ok & F.coalesce(same, F.lit(False))
    return j.filter(~ok).isEmpty()


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job", ["forecast", "approval", "runs"])
def test_merges_in_batches_match_one_merge(spark, root, job):
    t = Tables(spark, root)
    if job == "forecast":
        src, keys, merge, view = t.forecast_metrics, merges.FORECAST_KEY, merges.merge_forecasts, lambda d: d
    elif job == "approval":
        src, keys, merge, view = t.event_status, ["event_id"], merges.merge_statuses, merges.approval_view
    else:
        src, keys, merge, view = t.performance_log, merges.RUN_KEY, merges.merge_runs, merges.run_view
    whole = KeyedTable(spark, work_path(spark, f"test_{job}_whole"), keys)
    merge(whole, src, "all")
    # compaction every two batches: the result mixes a compacted base and a delta
    split = KeyedTable(spark, work_path(spark, f"test_{job}_split"), keys, compact_every=2)
    batches = parts(src, 3)
    for i in (2, 0, 1):
        assert merge(split, batches[i], f"b{i}")
    # a batch delivered again is skipped
    assert not merge(split, batches[0], "b0")
    assert same_rows(view(split.read()), view(whole.read()), list(keys))
    kinds = sorted(e["kind"] for e in split._log().collect())
    assert kinds == ["base", "delta", "delta", "delta"]
    # a fresh handle on the same folder reads the same table
    again = KeyedTable(spark, split.path, keys, split.combine)
    assert same_rows(view(again.read()), view(whole.read()), list(keys))


def test_merge_stopped_half_way_leaves_table_unchanged(spark, sf001):
    src = Tables(spark, sf001).event_status
    b = parts(src, 2)
    t = KeyedTable(spark, work_path(spark, "test_half_merge"), ["event_id"], merges.combine_approvals)
    assert merges.merge_statuses(t, b[0], "b0")
    before = merges.approval_view(t.read())
    # a part written without its log entry, as when a merge stops before committing
    merges.approval_partials(b[1]).write.parquet(f"{t.path}/v=00000002-unfinished")
    assert same_rows(merges.approval_view(t.read()), before, ["event_id"])
    assert t.applied() == {"b0"}
    # running the batch again writes a new part beside the unfinished one and applies it once
    assert merges.merge_statuses(t, b[1], "b1")
    assert not merges.merge_statuses(t, b[1], "b1")
    whole = merges.approval_view(merges.combine_approvals(merges.approval_partials(src)))
    assert same_rows(merges.approval_view(t.read()), whole, ["event_id"])
