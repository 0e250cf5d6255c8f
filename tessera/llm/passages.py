"""Remove passages that an earlier document already has.

A byte goes when a string of PASSAGE bytes around it also starts in a document
with a smaller id. Texts are dealt to shards of bounded size. A first exchange
of sampled fingerprints tells each shard which regions of its texts may occur
elsewhere. The shard builds a suffix array over those regions, whose common
prefixes group equal strings. The sorted groups of all shards are merged by
binary search, and each shard learns which of its groups start earlier elsewhere."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.suffix_array import common_prefixes, suffix_array
from tessera.session import work_path
from tessera.sources.report import staged
from tessera.sources.tables import read_table

#: Length in bytes of the strings that count as repeated.
PASSAGE = 50
#: Bytes per sampled fingerprint; every PASSAGE bytes hold at least one whole one.
#: Longer ones are more samples, but fewer of them recur by chance.
ANCHOR = 30
#: Average bytes of text in a shard, and in the share of all text that one range
#: of fingerprints stands for.
SHARD_BYTES, RANGE_BYTES = 4_000_000, 32_000_000

_ODD, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_MESSAGE = "shard int, part int, kind string, payload binary"


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all strings of `size` bytes."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(data), _ODD))
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers))
    x = (sums[size:] - sums[:-size]) * np.cumprod(np.full(n, _INVERSE))
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sampled fingerprint of each string of PASSAGE bytes is the least in it, so
    equal strings have the same one. Neighbours mostly share theirs: returned are
    the starts at which it changes and the fingerprints from there on."""
    values = _hashes(data, ANCHOR)
    width = PASSAGE - ANCHOR + 1
    if len(values) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least, span = values, 1
    while span < width:  # minimum over windows of doubling width
        step = min(span, width - span)
        least = np.minimum(least[:len(least) - step], least[step:])
        span += step
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return starts, least[starts]


def _ranges(values: np.ndarray, parts: int) -> np.ndarray:
    """Number of the range, out of `parts` equal ones, that each hash lies in."""
    return ((values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _cut(values: np.ndarray, parts: int) -> list[slice]:
    """The slice of each range in ascending hashes."""
    bounds = np.searchsorted(_ranges(values, parts), np.arange(parts + 1))
    return [slice(a, b) for a, b in zip(bounds, bounds[1:])]


def _packed(values: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones: high bytes that are
    nearly all zero vanish when Spark compresses them."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


class _Shard:
    """The distinct texts of a shard, in order of their place."""

    def __init__(self, texts: pd.DataFrame, messages: pd.DataFrame, parts: int):
        self.parts, self.sent = parts, {k: m.sort_values("part").payload.tolist() for k, m in messages.groupby("kind")}
        first = np.frombuffer(b"".join(self.sent.get("first", [])), ">i8").astype(np.int64)
        # rows come in any order, and later copies of a text can be among them
        texts = texts[texts.text_id.isin(first)].sort_values(["place", "text_id"]).drop_duplicates("text_id")
        self.places, self.text_ids = texts.place.to_numpy(), texts.text_id.to_numpy()
        self.data = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts.text]

    def samples(self) -> pd.DataFrame:
        """Per range the low halves of the sampled hashes, twice where several texts have one."""
        each = [np.unique(anchors(d)[1]) for d in self.data]
        found, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *each]), return_counts=True)
        found = np.repeat(found, np.minimum(counts, 2))
        return pd.DataFrame({"part": range(self.parts), "payload": [found[s].astype("<u4").tobytes() for s in _cut(found, self.parts)]})

    def _regions(self):
        """(text number, start, end) of the parts whose strings have a sample that other texts have too."""
        known = np.concatenate([np.empty(0, np.int64), *(np.frombuffer(x, "<u4").astype(np.int64) | p << 32
                                                        for p, x in enumerate(self.sent.get("repeated", [])))])
        for number, data in enumerate(self.data):
            starts, values = anchors(data)
            low = (values & np.uint64(0xFFFFFFFF)).astype(np.int64)
            whole = low | _ranges(values, self.parts) << 32
            at = np.minimum(np.searchsorted(known, whole), max(0, len(known) - 1))
            shared = known[at] == whole if len(known) else np.zeros(len(whole), bool)
            edges = np.append(starts, max(0, len(data) - PASSAGE + 1))
            for i, j in np.flatnonzero(np.diff(np.concatenate([[False], shared, [False]]))).reshape(-1, 2):
                yield number, edges[i], edges[j] + PASSAGE - 1

    def _strings(self):
        """All strings of PASSAGE bytes in the regions, in order of their texts: the
        symbols of the regions, and per string its place there, its text and its start."""
        pieces, regions, at = [np.empty(0, np.int16)], [], 0
        for number, start, end in self._regions():
            pieces += [self.data[number][start:end].astype(np.int16), np.array([256], np.int16)]
            regions.append((number, start, at, end - start - PASSAGE + 1))
            at += end - start + 1
        number, start, at, count = np.array(regions, dtype=np.int64).reshape(-1, 4).T
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.concatenate(pieces), np.repeat(at, count) + inner, np.repeat(number, count), np.repeat(start, count) + inner

    def runs(self) -> pd.DataFrame:
        """For each range the ascending hashes of the strings and the places of their first texts."""
        symbols, where, owner, _ = self._strings()
        hashes, first = np.unique(_hashes(symbols, PASSAGE)[where] if len(where) else np.empty(0, np.uint64), return_index=True)
        rows = [(p, _packed(np.diff(hashes[s], prepend=np.uint64(0))), _packed(self.places[owner[first[s]]]))
                for p, s in enumerate(_cut(hashes, self.parts))]
        return pd.DataFrame(rows, columns=["part", "hashes", "places"])

    def cleaned(self) -> pd.DataFrame:
        """What is left of each text, when the ranges have told which strings start
        in an earlier text elsewhere. The suffix array groups the strings: those with
        a common prefix of PASSAGE bytes are equal, and all but the first go."""
        symbols, where, owner, begin = self._strings()
        order, group = suffix_array(symbols), np.empty(len(symbols), dtype=np.int64)
        group[order] = np.cumsum(common_prefixes(symbols, order) < PASSAGE)
        group, first = group[where], np.full(len(symbols) + 1, len(where))
        np.minimum.at(first, group, np.arange(len(where)))
        values = _hashes(symbols, PASSAGE)[where] if len(where) else np.empty(0, np.uint64)
        hashes = np.unique(values)
        earlier = np.zeros(len(hashes), dtype=bool)
        for s, bits in zip(_cut(hashes, self.parts), self.sent.get("earlier", [])):
            earlier[s] = np.unpackbits(np.frombuffer(bits, np.uint8), count=s.stop - s.start)
        one = first[group]
        gone = earlier[np.searchsorted(hashes, values[one])] | (self.places[owner[one]] < self.places[owner])
        owner, begin = owner[gone], begin[gone]
        cuts, out = np.searchsorted(owner, np.arange(len(self.data) + 1)), []
        for i, data in enumerate(self.data):
            starts = begin[cuts[i]:cuts[i + 1]]
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + PASSAGE, -1)
            removed = np.cumsum(edges)[:-1] > 0
            spans = np.count_nonzero(np.diff(np.append(False, removed).astype(np.int8)) == 1)
            out.append((self.text_ids[i], len(data), int(removed.sum()), spans, data[~removed].tobytes()))
        return pd.DataFrame(out, columns=["text_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _repeated(samples: pd.DataFrame) -> pd.DataFrame:
    """For each shard those of its samples that several texts have."""
    own = [np.frombuffer(x, "<u4") for x in samples.payload]
    found = np.sort(np.concatenate(own))
    found = np.append(found[1:][found[1:] == found[:-1]], np.uint32(0xFFFFFFFF))
    shared = [x[found[np.minimum(np.searchsorted(found, x), len(found) - 1)] == x] for x in own]
    return samples[["shard", "part"]].assign(kind="repeated", payload=[np.unique(x).tobytes() for x in shared])


def _earlier(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the sorted groups of all shards; for each shard a bit per group that
    tells whether the string starts in an earlier text elsewhere."""
    own = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in runs.hashes]
    places = [_unpacked(x).astype(np.int64) for x in runs.places]
    merged = np.sort(np.concatenate(own))
    merged = merged[np.append(True, merged[1:] != merged[:-1])[:len(merged)]]
    least = np.full(len(merged), np.iinfo(np.int64).max)
    at = [np.searchsorted(merged, x) for x in own]
    for a, p in zip(at, places):
        np.minimum.at(least, a, p)
    return runs[["shard", "part"]].assign(
        kind="earlier", payload=[np.packbits(least[a] < p).tobytes() for a, p in zip(at, places)])


def without_repeats(docs: DataFrame, kept: Callable[[Column], Column] = lambda c: c, row: Column | None = None) -> DataFrame:
    """Remove from each row of `docs` (doc_id, text) what an earlier document has.

    Returns doc_id, text_id (hash of the text), n_bytes, n_removed, n_spans
    (runs of removed bytes) and kept, the remaining UTF-8 bytes, or what the
    function `kept` makes of the column that holds them; also row, the value of
    that expression over `docs` where one is given. Strings are
    judged on the texts as given. Null texts count as empty; rows without an id
    come after all others; rows with equal ids don't take from each other. Texts
    below PASSAGE bytes stay whole. An empty table gives an empty result."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    shards, parts = total // SHARD_BYTES + 1, total // RANGE_BYTES + 32
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1)).alias("place"),
                       F.xxhash64(text).alias("text_id"), text.alias("text"), *([] if row is None else [row.alias("row")]))
    shard = F.pmod(F.xxhash64("place", "text_id"), F.lit(shards)).cast("int").alias("shard")
    texts = rows.select(shard, "place", "text_id", "text")
    firsts = rows.groupBy("text_id").agg(F.min("place").alias("place"))
    taken = firsts.select(shard, F.lit("first").alias("kind"), F.lit(0).alias("part"),
                          F.unhex(F.lpad(F.hex("text_id"), 16, "0")).alias("payload"))
    taken = staged(taken, work_path(spark, "first-texts"))

    def each(messages: list[DataFrame], step: str, schema: str) -> DataFrame:
        def run(key: tuple, t: pd.DataFrame, m: pd.DataFrame) -> pd.DataFrame:
            return getattr(_Shard(t, m, parts), step)().assign(shard=key[0])

        return texts.groupBy("shard").cogroup(reduce(DataFrame.unionByName, messages).groupBy("shard")).applyInPandas(run, schema)

    samples = each([taken], "samples", "shard int, part int, payload binary")
    repeated = samples.groupBy("part").applyInPandas(_repeated, _MESSAGE)
    runs = each([taken, repeated], "runs", "shard int, part int, hashes binary, places binary")
    earlier = runs.groupBy("part").applyInPandas(_earlier, _MESSAGE)
    cleaned = each([taken, repeated, earlier], "cleaned", "shard int, text_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    # texts are turned into what is asked for before they are exchanged
    cleaned = cleaned.select("text_id", "n_bytes", "n_removed", "n_spans", kept(F.col("kept")).alias("kept"))
    copies = rows.drop("text").join(firsts.withColumnRenamed("place", "_first"), "text_id")
    whole = (F.col("place") > F.col("_first")) & (F.col("n_bytes") >= PASSAGE)
    return copies.join(cleaned, "text_id").select(
        "doc_id", "text_id", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(whole, F.lit(1)).otherwise(F.col("n_spans")).cast("long").alias("n_spans"),
        F.when(whole, kept(F.lit(b""))).otherwise(F.col("kept")).alias("kept"), *([] if row is None else ["row"]))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    return without_repeats(read_table(spark, root, "documents"), lambda kept: F.sha2(kept, 256)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").alias("kept_sha256"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with repeated passages cut out of their text. Rows of
    which nothing but white space is left go; n_chars follows the text where the
    table has it. Characters cut in half are dropped."""
    @F.pandas_udf("string")
    def readable(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: bytes(b).decode("utf-8", "ignore"), na_action="ignore")

    # the other columns travel as one, so none of their names can clash; a text
    # comes back with its remaining bytes and isn't exchanged a second time
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    found = without_repeats(docs, row=F.struct(others, F.col("text").isNull().alias("no_text")))
    cut = F.col("n_removed") > 0
    found = found.select("row", cut.alias("cut"), F.coalesce(readable(F.when(cut, F.col("kept"))), F.col("kept").cast("string")).alias("left"))
    found = found.filter(~F.col("cut") | F.col("left").rlike(r"\S"))
    changed = {"text": F.when(~F.col("row.no_text"), F.col("left"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("cut"), F.length("left")).otherwise(F.col("row.others.n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col("row.others")[c]).alias(c) for c in docs.columns])
