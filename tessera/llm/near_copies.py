"""Find near copies of documents by order-sensitive MinHash.

A sketch takes the smallest hashed five-word shingles of a text, each labelled
with its occurrence, and keeps them in text order, so moved text changes it and
small edits mostly don't. Texts with a common sketch are candidates, and a banded
alignment of their words decides. Linked texts form a class.

Candidates stay linear in the texts: each text of a bucket is compared with one
head only. Texts of buckets that still hold several classes meet again, first under
another head, then in buckets of two and of three common sketches, which a mere
common passage seldom fills."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources.report import Scratch, staged
from tessera.sources.tables import read_table

#: Words per shingle, and the share of words left alone from which two texts are
#: near copies: at most 15 of 100 words may be inserted, deleted or replaced.
SHINGLE, SIMILARITY = 5, 0.85
#: Sketches per text, and shingles per sketch.
SKETCHES, PER_SKETCH = 32, 2
#: Sketches that make one key in each round, and the steps between them.
KEY_LENGTHS, STEPS = (1, 1, 2, 3), (1, 2, 3, 5)
#: Bits that tell which texts a step needs, at most 8 MB whatever the input, and bits per row of them.
MARKS, MARKS_PER_ROW = 1 << 26, 1 << 15

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """64-bit hashes of the words of each text, cut at ASCII white space."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    gap = (data == 32) | (data - 9 < 5)
    opens = np.flatnonzero(~gap & np.append(True, gap[:-1]))
    if not len(opens):
        return [np.empty(0, np.uint64)] * len(texts)
    marks = np.zeros(len(data), dtype=np.int64)
    marks[opens] = opens
    place = (np.arange(len(data)) - np.maximum.accumulate(marks)).astype(np.uint64)
    values = _mix((place << np.uint64(8)) + data + np.uint64(1))
    values[gap] = 0
    words = _mix(np.add.reduceat(values, opens))
    return np.split(words, np.searchsorted(opens, np.cumsum([len(r) + 1 for r in raw])[:-1]))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles in text order, the n-th occurrence of a
    shingle told apart from the others; a shorter text is one shingle."""
    size = max(1, min(SHINGLE, len(words)))
    out = np.zeros(max(1, len(words) - size + 1), dtype=np.uint64)
    for i in range(min(size, len(words))):
        out = _mix(out + words[i:i + len(out)])
    order = np.argsort(out, kind="stable")
    ranked = out[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    if not new.all():
        at = np.arange(len(out))
        out[order] = ranked + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64) * _ODD
    return out


def sketches(grams: np.ndarray) -> np.ndarray:
    """The sketches under which a text meets its near copies: of each of several
    orders of the shingles the first two, as they follow each other in the text."""
    factors, out = _mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * _ODD) | np.uint64(1), []
    for some in np.array_split(factors, min(SKETCHES, len(grams) * SKETCHES // 250_000 + 1)):
        values, each = _mix(grams * some[:, None]), np.arange(len(some))
        places = np.empty((PER_SKETCH, len(some)), np.int64)
        for i in range(PER_SKETCH):
            places[i] = values.argmin(axis=1)
            values[each, places[i]] = np.iinfo(np.uint64).max
        found = np.zeros(len(some), np.uint64)
        for place in np.sort(places, axis=0):
            found = _mix(found + grams[place])
        out.append(found)
    return (np.concatenate(out) + np.arange(SKETCHES, dtype=np.uint64)).view(np.int64)


def within_edits(a: list[int], b: list[int], limit: int) -> bool:
    """Whether at most `limit` inserted, deleted or replaced words turn `a` into `b`.

    The alignment table is filled column by column. Integers hold one column as
    bits, by which the next cell is larger or smaller, so one operation treats them
    all. Only the band within `limit` of the diagonal is kept: it moves on after
    each block of columns, and what it leaves counts as if never equal again."""
    n, m = len(a), len(b)
    if abs(n - m) > limit:
        return False
    block, low, high, edge, up, down = 2 * limit + 64, 0, 0, 0, 0, 0
    for start in range(0, max(m, 1), block):
        left = max(0, start - limit) - low
        gone = (1 << left) - 1
        edge += (up & gone).bit_count() - (down & gone).bit_count()
        up, down, low = up >> left, down >> left, low + left
        top = min(n, start + block + limit)
        up |= (1 << top - low) - (1 << high - low) if top > high else 0
        high, where = max(high, top), {}
        for i, word in enumerate(a[low:high]):
            where[word] = where.get(word, 0) | 1 << i
        inside = (1 << high - low) - 1
        for word in b[start:start + block]:
            same = where.get(word, 0)
            across = ((same & up) + up ^ up) | same
            more, less = down | ~(across | up) & inside, up & across
            more, less, same = more << 1 | 1, less << 1, same | down
            up, down = (less | ~(same | more)) & inside, more & same & inside
        edge += len(b[start:start + block])
    return edge + up.bit_count() - down.bit_count() <= limit


def near(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether the texts with these word hashes are near copies. An edit changes
    at most SHINGLE shingles, so texts that share too few need no alignment."""
    limit = int((1 - similarity) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > limit:
        return False
    grams = shingles(a), shingles(b)
    common = len(np.intersect1d(*grams, assume_unique=True))
    return common >= max(map(len, grams)) - SHINGLE * limit and within_edits(a.tolist(), b.tolist(), limit)


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for the nodes of `links` (a, b): root is the smallest node
    that is connected. Stars are hung from smaller and smaller nodes until
    nothing changes; each round is a written table."""
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = larger.unionByName(least.filter("root < a").select("a", F.col("root").alias("b"))).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        links = down.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("x")) \
            .select("x.*").filter("a != b").distinct()
        links = scratch.keep(links)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def bucketed(texts: DataFrame, length: int, order: int = 0) -> DataFrame:
    """The buckets of several `texts` (text_id, sketches) with `length` common
    sketches: key, text_id, head (the text that comes first in this `order`)."""
    starts = [(i, step) for i in range(SKETCHES) for step in (STEPS if length > 1 else STEPS[:1])]
    at = F.array(*[F.array(*[F.lit((i + step * j) % SKETCHES) for j in range(length)]) for i, step in starts])
    key = F.transform(at, lambda places: F.xxhash64(F.transform(places, lambda i: F.get("sketches", i))))
    keyed = texts.select("text_id", F.explode(key if length > 1 else F.col("sketches")).alias("key"))
    bucket = Window.partitionBy("key")
    head = F.min_by("text_id", F.xxhash64(F.lit(order), "text_id")).over(bucket)
    return keyed.select("key", "text_id", head.alias("head"), F.count(F.lit(1)).over(bucket).alias("n")).filter("n > 1").drop("n")


def among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of `texts` whose text_id is in `wanted` (text_id, each once).

    Texts are large and few of them are wanted, so most others are left out by a
    bit of their id before the join exchanges any. (Spark would move a semi join
    below that step.)"""
    mark = F.pmod("text_id", F.lit(MARKS))
    row, bit = F.floor(mark / MARKS_PER_ROW), mark % MARKS_PER_ROW
    marks = wanted.groupBy(row.alias("_row")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.call_function("getbit", byte, (bit % 8).cast("int")) == 1
    likely = texts.withColumn("_row", row).join(F.broadcast(marks), "_row").filter(marked).select(*texts.columns)
    return likely.join(wanted, "text_id")


def linked(pairs: DataFrame, words: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) that are near copies, by their `words` (text_id, words)."""
    def accepted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = lambda data: np.frombuffer(data, "<u4").astype(np.uint64)
        for batch in batches:
            yield batch.loc[[near(hashes(x), hashes(y), similarity) for x, y in zip(batch.words, batch.other)], ["a", "b"]]

    involved = pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    words = scratch.keep(among(words, involved).dropDuplicates(["text_id"]))
    both = (pairs.join(words.withColumnRenamed("text_id", "a"), "a")
            .join(words.withColumnsRenamed({"text_id": "b", "words": "other"}), "b"))
    return scratch.keep(both.select("a", "b", "words", "other").mapInPandas(accepted, "a long, b long"))


def classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every row of `docs` (doc_id, text): doc_id, text_id, root
    (smallest text_id that is linked, which tells classes apart even where ids
    are null or repeated), class_id (smallest doc_id of the class) and
    class_size (rows in it).

    A null text counts as empty; texts without words are copies of each other
    only where they are equal. Rows without an id sort after all others in the
    choice of class_id. An empty table gives an empty result."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_id"))

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                some = batch[at:at + 100]
                words = word_hashes(list(some.text))
                yield pd.DataFrame({"doc_id": some.doc_id.astype("Int64"), "text_id": some.text_id,
                                    "sketches": [sketches(shingles(w)) if len(w) else [] for w in words],
                                    "words": [(w >> np.uint64(32)).astype("<u4").tobytes() for w in words]})

    with Scratch(spark, "near-copies") as scratch:
        ids = scratch.keep(docs.mapInPandas(sketched, "doc_id long, text_id long, sketches array<long>, words binary"))
        texts = ids.select("text_id", "sketches").dropDuplicates(["text_id"]).filter(F.size("sketches") > 0)
        roots = spark.createDataFrame([], "node long, root long")
        compared = links = spark.createDataFrame([], "a long, b long")
        for order, length in enumerate(KEY_LENGTHS):
            members = scratch.keep(bucketed(texts, length, order))
            # texts of one class have few heads in many buckets, so each pair counts once
            apart = scratch.keep(unlike(members.filter("text_id != head").select("text_id", "head").distinct(), roots))
            pairs = apart.select(F.greatest("text_id", "head").alias("a"), F.least("text_id", "head").alias("b")).distinct()
            pairs = scratch.keep(pairs.join(compared, ["a", "b"], "left_anti"))
            compared = compared.unionByName(pairs)
            found = linked(pairs, ids.select("text_id", "words"), similarity, scratch)
            links = links.unionByName(found)
            roots = components(links, scratch)
            # a bucket holds several classes where a text isn't in the class of its head
            refused = apart.join(found, (F.greatest("text_id", "head") == found["a"]) & (F.least("text_id", "head") == found["b"]), "left_anti")
            mixed = members.join(unlike(refused, roots), ["text_id", "head"], "left_semi").select("key").distinct()
            again = scratch.keep(members.join(mixed, "key").select("text_id").distinct())
            texts = scratch.keep(among(ids.select("text_id", "sketches"), again).dropDuplicates(["text_id"]))
            if texts.isEmpty():
                break
        rows = rooted(ids.select("doc_id", "text_id"), roots, "text_id", "root")
        groups = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
        found = rows.join(groups, "root").select("doc_id", "text_id", "root", "class_id", "class_size")
        return staged(found, work_path(spark, "near-copy-classes"))


def rooted(df: DataFrame, roots: DataFrame, text: str, name: str) -> DataFrame:
    """`df` with the root of its column `text` as `name`; a text without links is its own."""
    found = roots.select(F.col("node").alias(text), F.col("root").alias(name))
    return df.join(found, text, "left").withColumn(name, F.coalesce(name, text))


def unlike(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The `pairs` (text_id, head) that are not in one class."""
    both = rooted(rooted(pairs, roots, "text_id", "_of"), roots, "head", "_head")
    return both.filter("_of != _head").select("text_id", "head")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document of the corpus."""
    return classes(read_table(spark, root, "documents")).select("doc_id", "class_id", "class_size")


def one_per_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of `docs` without near copies: of each class the row with the
    smallest doc_id stays, once. Columns stay as they are, whatever their names."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("first")
    kept = classes(docs, similarity).groupBy("root").agg(first).select("first.doc_id", "first.text_id")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text"))
    return (rows.join(kept, F.col("id").eqNullSafe(kept["doc_id"]) & (F.col("text") == kept["text_id"]))
            .dropDuplicates(["id", "text"]).select("row.*"))
