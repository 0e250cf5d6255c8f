"""Token id files: a corpus as ids in document order, entropy coded.

The files are Parquet tables with one row per segment: the documents it holds
and their tokens as written by `tessera.llm.ans`. Segments are cut between
documents, ordered by (shard, segment), and decode independently."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import ans
from tessera.llm.words import WordCodes
from tessera.session import work_path
from tessera.sources.tables import read_table

#: The id after each document.
END = 0
#: A segment is closed by the document that brings it to this many tokens.
SEGMENT_TOKENS = 4_000_000

SEGMENTS = """shard int, segment int, doc_ids array<long>, doc_tokens array<long>, n_tokens long, symbols binary,
    freqs binary, states binary, offsets binary, checksums binary, words binary"""

# A space between white space (or before the end) belongs to a run that the
# encoder splits as a whole.
_LONG_GAP = re.compile(r"\s (?:\s|$)")
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"


@lru_cache(maxsize=1)
def byte_pair_encoder(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to their ids in a row and the number of ids of each,
    equal to the tokenizer file's own encoding without special tokens added.

    Text is cut before single spaces, where byte-level encoders cut too, and
    each distinct word goes through the tokenizer once, many new ones in a call.
    Texts with longer gaps go through it whole. A Python worker keeps the word
    table for all its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    opens = np.zeros(tokenizer.get_vocab_size(), dtype=bool)  # tokens that begin with a space
    opens[[i for token, i in tokenizer.get_vocab().items() if token.startswith(_SPACE)]] = True

    def run(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype=np.int64) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def words_of(keys: list, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # words without white space at their edges can share a text: a token
        # that begins with a space then begins a word
        plain = np.array([type(k) is str and k != "" and not (k[0].isspace() or k[-1].isspace()) for k in keys], dtype=bool)
        joined = [k for k, p in zip(keys, plain) if p]
        found = run(["".join([" " + k for k in joined[i:i + 1000]]) for i in range(0, len(joined), 1000)])
        others = run([k[0] if isinstance(k, tuple) else " " + k for k, p in zip(keys, plain) if not p])
        ids = np.concatenate([np.empty(0, np.int64), *found, *others])
        shared = sum(map(len, found))
        sizes = np.append(np.diff(np.append(np.flatnonzero(opens[ids[:shared]]), shared)), [len(x) for x in others]).astype(np.int64)
        order = np.argsort(~plain, kind="stable")  # where each of these sizes belongs
        starts, placed = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        starts[order], placed[order] = np.cumsum(sizes) - sizes, sizes
        ends = np.cumsum(placed)
        return ids[np.arange(len(ids)) + np.repeat(starts - ends + placed, placed)], placed

    table = WordCodes(words_of)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        table.trim()
        numbers, words = [], []
        for text in texts:
            if _LONG_GAP.search(text):
                keys = [(text,)]
            else:
                first, *rest = text.split(" ")
                keys = [(first,), *rest]
            numbers += table.numbers(keys)
            words.append(len(keys))
        ids, sizes = table.codes(np.array(numbers, dtype=np.int64))
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(words))]
        return ids, np.diff(ends)

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end: int = END,
                 segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Write the tokens of `docs` (doc_id, text) to `path` in ascending doc_id order.

    Every document is followed by the id `end`; a null or empty text has only
    that. Rows with equal ids follow each other, null ids come first. The
    folder must not exist yet."""
    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, shard, done = byte_pair_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        ids, doc_ids, sizes = [], [], []

        def closed() -> pd.DataFrame:
            row = ans.encode(np.concatenate(ids)) | {"shard": shard, "segment": done, "doc_ids": doc_ids, "doc_tokens": sizes}
            return pd.DataFrame([row])[["shard", "segment", "doc_ids", "doc_tokens", "n_tokens", "symbols", "freqs",
                                        "states", "offsets", "checksums", "words"]]

        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch[at:at + 500]
                flat, counts = encode([t or "" for t in some.text])
                ids.append(np.insert(flat, np.cumsum(counts), end))
                doc_ids += [None if pd.isna(i) else int(i) for i in some.doc_id]
                sizes += (counts + 1).tolist()
                if sum(map(len, ids)) >= segment_tokens:
                    yield closed()
                    ids, doc_ids, sizes, done = [], [], [], done + 1
        if ids:
            yield closed()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranged = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.mapInPandas(segments, SEGMENTS).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: doc_id, start (tokens before it), n_tokens and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers)."""
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.to_dict("records"):
                ids, counts = ans.decode(s).astype("<u4"), np.asarray(s["doc_tokens"], dtype=np.int64)
                ends = np.cumsum(counts)
                yield pd.DataFrame({
                    "shard": s["shard"], "segment": s["segment"], "doc_id": pd.array(list(s["doc_ids"]), dtype="Int64"),
                    "inside": ends - counts, "n_tokens": counts,
                    "ids_crc32": [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, counts)]})

    stored = spark.read.schema(SEGMENTS).parquet(path)
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    before = lambda n, w: F.coalesce(F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (stored.select("shard", "segment", before("n_tokens", Window.partitionBy("shard").orderBy("segment")).alias("_in"))
              .join(shards.select("shard", before("_n", Window.orderBy("shard")).alias("_before")), "shard")
              .select("shard", "segment", (F.col("_before") + F.col("_in")).alias("_start")))
    read = stored.mapInPandas(documents, "shard int, segment int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return (read.join(starts, ["shard", "segment"])
            .select("doc_id", (F.col("_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokens of all documents and list what the files hold."""
    path = work_path(spark, "tokens")
    write_tokens(read_table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path)
