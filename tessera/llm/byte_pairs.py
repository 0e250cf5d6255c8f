"""Byte-pair encoding and decoding with merges made for many words at once.

The library that a tokenizer file is written for merges one word after the
other. Here the symbols of all new words of a batch lie in one flat array. Each
round finds the rank of every neighbouring pair by binary search over the sorted
pair keys, and every word makes its lowest-ranked merge, wherever that pair occurs in
it. A word therefore takes at most as many rounds as it has different merges, and
a round costs its length: even a word of a million characters is no special case.

The ids equal those of the library, with no special tokens added."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import WordCodes
from tessera.sources.tables import read_table

#: The rank of a pair that can't be merged.
_NEVER = np.iinfo(np.int32).max
#: A single space between other characters opens a word, so a text can be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_LONG_GAP = re.compile(r"\s\s|^\s|\s$|[^\S ]")
#: Texts coded at once.
_TEXTS = 500


class BytePairCoder:
    """Encodes and decodes as a byte-level BPE tokenizer file says.

    Files that change the text first, drop merges at random, or whose merges use
    symbols made by later merges are refused: their rules are not those above."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        model, added = rules["model"], rules["added_tokens"]
        plain = rules["normalizer"] is None and (rules["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        if not plain or model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges") or any(
                t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._words_of = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        vocab = model["vocab"]
        self._added = {t["content"]: t["id"] for t in added}
        longest = sorted(self._added, key=len, reverse=True)
        self._added_in = re.compile("(" + "|".join(map(re.escape, longest)) + ")") if longest else None

        # The file writes each byte as a character: printable Latin-1 ones stand
        # for themselves, the others follow from 256 on.
        shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        self._of_char = np.zeros(max(map(ord, byte_of)) + 1, np.int32)
        self._of_char[list(map(ord, byte_of))] = [vocab[c] for c in byte_of]
        self._texts = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocab.items() if set(token) <= byte_of.keys()}
        self._texts |= {i: token.encode() for token, i in self._added.items()}

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, self._made = (np.array([vocab[x] for x in part], dtype=np.int64)
                                   for part in (*zip(*merges), ["".join(m) for m in merges]))
        rank = np.arange(len(merges))
        born = np.full(max(vocab.values()) + 1, -1)
        born[self._made[::-1]] = rank[::-1]
        if (np.maximum(born[left], born[right]) >= rank).any():
            raise ValueError(f"{path} merges symbols before they are made")
        self._base = len(born)
        keys = left * self._base + right
        self._rank_of = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._rank_of]
        self._table = WordCodes(self._encode_chunks)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self._base + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._rank_of[at], _NEVER)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, given in a row with the size of each
        word (at least 1); the same form comes back."""
        words, out = np.arange(len(sizes)), []
        starts = np.cumsum(sizes) - sizes
        ranks = np.full(len(symbols), _NEVER, np.int32)
        if len(symbols):
            ranks[:-1] = self._ranks(symbols[:-1], symbols[1:])
        ranks[starts + sizes - 1] = _NEVER  # no merge reaches over a word's end
        while len(words):
            best = np.minimum.reduceat(ranks, starts)
            done = best == _NEVER
            if done.any():
                gone = np.repeat(done, sizes)
                out.append((words[done], sizes[done], symbols[gone]))
                symbols, ranks, words, sizes, best = symbols[~gone], ranks[~gone], words[~done], sizes[~done], best[~done]
                starts = np.cumsum(sizes) - sizes
                if not len(words):
                    break
            hit = ranks == np.repeat(best, sizes)
            # In a run of one symbol the hits overlap: every second one counts.
            place = np.arange(len(hit))
            opens = np.where(hit & ~np.append(False, hit[:-1]), place, 0)
            hit &= (place - np.maximum.accumulate(opens)) % 2 == 0
            at = np.flatnonzero(hit)
            symbols[at], ranks[at] = self._made[ranks[at]], ranks[at + 1]
            kept = np.ones(len(hit), bool)
            kept[at + 1] = False
            sizes = sizes - np.add.reduceat(hit, starts, dtype=np.int64)
            symbols, ranks = symbols[kept], ranks[kept]
            starts = np.cumsum(sizes) - sizes
            # Only pairs with a merged symbol are new; the last pair of a word stays closed.
            at -= np.arange(len(at))
            ends = np.zeros(len(symbols) + 1, bool)
            ends[starts + sizes - 1] = ends[-1] = True
            new = np.concatenate([at, at - 1])
            new = new[(new >= 0) & ~ends[new]]
            ranks[new] = self._ranks(symbols[new], symbols[new + 1])
            ranks[at[ends[at]]] = _NEVER
        if not out:
            return symbols, sizes
        order = np.argsort(np.concatenate([w for w, _, _ in out]))
        return _reordered(np.concatenate([s for _, _, s in out]), np.concatenate([n for _, n, _ in out]), order)

    def _encode_chunks(self, chunks: Sequence[str], _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in a row and how many each has."""
        words, fixed, counts = [], [], []
        for chunk in chunks:
            parts = self._added_in.split(chunk) if self._added_in else [chunk]
            before = len(words)
            for i, part in enumerate(parts):
                if i % 2:  # an added token stands as it is
                    fixed.append((len(words), self._added[part]))
                    words.append("!")
                elif part:
                    words += [w for w, _ in self._words_of(part)]
            counts.append(len(words) - before)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._of_char[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        ids, sizes = self.merge(symbols, sizes)
        if fixed:
            at, tokens = np.array(fixed, dtype=np.int64).T
            ids[(np.cumsum(sizes) - sizes)[at]] = tokens
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts, dtype=np.int64))]
        return ids.astype(np.int64), np.diff(ends)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and the number of ids of each. Each
        distinct word is merged once and kept in a table of bounded size."""
        self._table.trim()
        numbers, counts = [], np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            first, *rest = _CUT.split(text) if _LONG_GAP.search(text) else text.split(" ")
            chunks = [first, *[" " + r for r in rest]] if first else []
            numbers += self._table.numbers(chunks)
            counts[i] = len(chunks)
        ids, sizes = self._table.codes(np.array(numbers, dtype=np.int64))
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids, special tokens included; bytes that are no UTF-8
        become U+FFFD. Ids outside the vocabulary are left out."""
        return b"".join([self._texts.get(i, b"") for i in ids.tolist()]).decode("utf-8", "replace")


def _reordered(flat: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of `flat` with these sizes in another order."""
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    return flat[np.arange(len(flat)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)], sizes


@lru_cache(maxsize=1)
def _coder(path: str) -> BytePairCoder:
    """One coder per Python worker, so that its word table serves all its tasks."""
    return BytePairCoder(path)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of each row of `docs` (doc_id, text): doc_id, ids.

    One row per input row, repeated rows included. Null and empty texts have an
    empty list; an empty table gives an empty one. Other columns are left out."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                doc_ids, texts = batch.slice(at, _TEXTS).columns
                ids, counts = coder.encode([t or "" for t in texts.to_pylist()])
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_arrays([doc_ids, lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(coded, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows of `encoded` (doc_id, ids) with the decoded `text` added. A null
    list gives an empty text."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                doc_ids, lists = batch.slice(at, _TEXTS).columns
                flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
                texts = [coder.decode(ids) for ids in np.split(flat, ends[:-1])]
                yield pa.RecordBatch.from_arrays([doc_ids, lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: how many tokens it has, and
    digests of its ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    back = decode_documents(encode_documents(read_table(spark, root, "documents"), path), path)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
