"""A keyed table maintained by merging batches into it.

The table lives in one folder of the shared file system as Parquet parts
(`v=<n>-<unique id>`) and a log (`_log`, one small JSON file per commit)
recording each part's number, folder, kind and the id of the batch that
produced it. A part counts only once its log entry exists, so a merge that
stops half way leaves the table as it was and can simply be run again (the
unfinished part is never read, and nothing is overwritten); a batch whose id
is already in the log is skipped, so re-delivered batches apply once.

A merge writes only the batch, reduced to one row per key with the caller's
`combine` (a 'delta' part): its cost follows the batch, not the table. Reading
takes the latest 'base' part and the deltas after it and reduces their union
with the same `combine`, which must be associative per key (latest row,
sums, flags, sets). Every `compact_every` deltas the reduced table is written
as a new base, so a read never combines more than that many deltas. Parts
older than the latest base are no longer read. One writer at a time.

A merge can also record what it changes in the stored rows. That record is a
part of its own, committed by the same log file as the batch: either both
count or neither, and a repeated batch adds nothing to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "version long, batch_id string, kind string, part string"
Combine = Callable[[DataFrame], DataFrame]


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], combine: Combine | None = None,
                 compact_every: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.combine = combine
        self.compact_every = compact_every

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.path}/_log")
        except AnalysisException:
            return None

    def _entries(self, batch_id: str | None = None) -> list:
        """The log from the latest base on, so at most `compact_every` merges,
        and the entries of one batch however old they are."""
        log = self._log()
        if log is None:
            return []
        base = log.filter(F.col("kind") == "base").agg(F.coalesce(F.max("version"), F.lit(0))).scalar()
        return log.filter((F.col("version") >= base) | (F.col("batch_id") == F.lit(batch_id))).collect()

    def _new_part(self, version: int) -> str:
        return f"v={version:08d}-{uuid.uuid4().hex}"

    def _live(self, entries: list) -> tuple[int | None, list[int]]:
        """The latest base (None before the first compaction) and the deltas
        committed after it, in version order."""
        bases = [e["version"] for e in entries if e["kind"] == "base"]
        base = max(bases) if bases else None
        deltas = sorted(e["version"] for e in entries if e["kind"] == "delta" and e["version"] > (base or 0))
        return base, deltas

    def applied(self) -> set[str]:
        """The ids of all merged batches."""
        log = self._log()
        return set() if log is None else {r[0] for r in log.filter(F.col("kind") == "delta").select("batch_id").collect()}

    def _combined(self, entries: list, versions: list[int], combine: Combine | None) -> DataFrame:
        where = {e["version"]: e["part"] for e in entries if e["kind"] != "changes"}
        parts = [self.spark.read.parquet(f"{self.path}/{where[v]}") for v in versions]
        if len(parts) == 1:
            return parts[0]
        if combine is None:
            raise ValueError("reading several parts needs the table's combine function")
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        return combine(u)

    def next_version(self) -> int:
        return max((e["version"] for e in self._entries()), default=0) + 1

    def read(self) -> DataFrame | None:
        entries = self._entries()
        base, deltas = self._live(entries)
        live = ([base] if base else []) + deltas
        if not live:
            return None
        return self._combined(entries, live, self.combine)

    def changes(self) -> DataFrame | None:
        """The recorded changes of all merges (None before the first record)."""
        log = self._log()
        parts = [] if log is None else log.filter(F.col("kind") == "changes").select("part").collect()
        return self.spark.read.parquet(*[f"{self.path}/{r[0]}" for r in parts]) if parts else None

    def _commit(self, batch_id: str, entries: list[tuple[int, str, str]]) -> None:
        """Log parts as (version, kind, folder); one file, so all count at once."""
        (self.spark.createDataFrame([(v, str(batch_id), kind, part) for v, kind, part in entries], LOG_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.path}/_log"))

    def merge(self, batch: DataFrame, batch_id: str, combine: Combine | None = None,
              record: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None) -> bool:
        """Merge `batch` unless `batch_id` was applied before. Returns True when
        merged. `record(stored rows, batch)` gives the rows to keep as the
        record of what the batch changes (see `changes`)."""
        combine = combine or self.combine
        self.combine = combine
        entries = self._entries(batch_id)
        if batch_id in {e["batch_id"] for e in entries}:
            return False
        nxt = max((e["version"] for e in entries), default=0) + 1
        part = self._new_part(nxt)
        written = [(nxt, "delta", part)]
        if record is not None:
            record(self.read(), batch).write.mode("errorifexists").parquet(f"{self.path}/changes-{part}")
            written.append((nxt, "changes", f"changes-{part}"))
        combine(batch).write.mode("errorifexists").parquet(f"{self.path}/{part}")
        self._commit(batch_id, written)
        base, deltas = self._live(entries)
        if len(deltas) + 1 >= self.compact_every:
            self.compact(nxt + 1)
        return True

    def compact(self, version: int) -> None:
        """Write the reduced table as a new base part."""
        part = self._new_part(version)
        self.read().write.mode("errorifexists").parquet(f"{self.path}/{part}")
        self._commit(f"compact-{version}", [(version, "base", part)])


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest `order` values (nulls lose)."""
    cols = [c for c in df.columns]
    rank = F.struct(*[F.struct(F.col(o).isNotNull(), F.col(o)) for o in order])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_r"))
    return best.select("_r.*")
