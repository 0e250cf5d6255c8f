"""Subword pieces with merge dropout.

Byte-pair merging joins the best-ranked neighbouring pieces first. With dropout
some merges are passed over, so the same word appears in several segmentations
and a model learns its parts. Every occurrence of a word draws its own skips, by
a keyed hash: a run can be repeated exactly. All segmentations decode to the text."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import WordCodes
from tessera.sources.tables import read_table

#: Share of merges skipped.
DROPOUT = 0.1
#: The occurrence number that skips no merge.
_PLAIN = -1

#: How the model's pieces write a space, and what stands for that same
#: character where a text itself has it; a lone surrogate is in no text.
_SPACE, _LITERAL = "▁", "\udc81"

#: Words up to this length are merged side by side, as rows of an array; a
#: longer one has an agenda of its own, whose cost grows with its length only.
_ROW = 40
#: Rows merged at once, and the rank of a pair that can't be merged.
_ROWS, _NEVER = 4_000, np.iinfo(np.int64).max

#: Bytes of text encoded at once, and words that a coder remembers: what a worker
#: holds follows these, not the number or length of the documents it has met. Most
#: words beyond these are rare, so a larger table saves little.
_SLICE, _WORDS = 1 << 19, 200_000


def occurrences(keys: Iterable[int], counts: np.ndarray) -> np.ndarray:
    """A number for each word of texts with these keys and word counts, from which
    its skips are drawn."""
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    x = np.repeat(np.fromiter(keys, np.int64, len(counts)), counts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(32)) + place.astype(np.uint64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(33)).astype(np.int64)


class PieceCoder:
    """Segments texts with the vocabulary of a SentencePiece BPE model file."""

    def __init__(self, model_file: str, dropout: float = DROPOUT, seed: int = 7):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = lambda i: model.is_unknown(i) or model.is_control(i) or model.is_unused(i) or model.is_byte(i)
        self._ids = {model.id_to_piece(i): i for i in range(size) if not special(i)}
        ordered = sorted(self._ids, key=lambda p: (-model.get_score(self._ids[p]), self._ids[p]))
        self._ranks = {piece: rank for rank, piece in enumerate(ordered)}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._texts = {i: p.replace(_SPACE, " ").encode() for p, i in self._ids.items()}
        self._texts |= {i: bytes([b]) for b, i in enumerate(self._bytes)}
        self._cut, self._seed = int(dropout * 2 ** 32), seed
        self._table = WordCodes(self._plain, limit=_WORDS)
        # Symbols are numbered by rank; characters that only occur inside pieces follow.
        symbols = self._ranks | {c: len(ordered) + i for i, c in enumerate(sorted(set("".join(ordered)) - self._ranks.keys()))}
        self._of_char = np.full(0x110000, -1)
        for piece, number in symbols.items():
            if len(piece) == 1:
                self._of_char[ord(piece)] = number
        self._base, self._id_of_rank = len(symbols), np.array([self._ids[p] for p in ordered])
        pairs = [(symbols[p[:i]] * self._base + symbols[p[i:]], rank) for rank, p in enumerate(ordered)
                 for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols]
        self._pairs, self._pair_ranks = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T.copy()

    def segment(self, word: str, variant: int = 0, made: list | None = None) -> list[int]:
        """Piece ids of `word` and the space before it; `made` collects the merges."""
        parts = list((" " + word.replace(_SPACE, _LITERAL)).replace(" ", _SPACE))
        out = []
        for part in self._merge(parts, variant, made):
            if part in self._ids:
                out.append(self._ids[part])
            else:
                out += [self._bytes[b] for b in part.replace(_LITERAL, _SPACE).encode()]
        return out

    def _merge(self, parts: list[str], variant: int, made: list | None) -> list[str]:
        """Join neighbours, best rank first; the agenda is a heap of possible merges."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        ranks, agenda = self._ranks, []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (rank := ranks.get(parts[i] + parts[after[i]])) is not None:
                heapq.heappush(agenda, (rank, i, len(parts[i]), len(parts[after[i]])))

        for i in range(len(parts)):
            offer(i)
        while agenda:
            rank, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if len(parts[i]) != left or j >= len(parts) or len(parts[j]) != right or self._skips(rank, i, variant):
                continue  # merged meanwhile, or passed over
            if made is not None:
                made.append(rank << 32 | i)
            parts[i], parts[j], after[i] = parts[i] + parts[j], "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def segment_all(self, words: Sequence[str], variants: np.ndarray, merged: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words in a row and the number of ids of each, as
        `segment` gives them; `merged` collects word numbers and their merges."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        by_length = np.argsort(lengths, kind="stable")
        short = by_length[:np.searchsorted(lengths[by_length], _ROW, "right")]
        found, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in range(0, len(short), _ROWS):
            some = short[at:at + _ROWS]
            ids, sizes = self._segment_rows([words[i] for i in some.tolist()], lengths[some], variants[some], some, merged)
            found.append(ids)
            counts.append(sizes)
        for i in by_length[len(short):].tolist():
            made = None if merged is None else []
            ids = self.segment(words[i], int(variants[i]), made)
            if made:
                merged.append((np.full(len(made), i), np.array(made, dtype=np.int64)))
            found.append(np.array(ids, dtype=np.int64))
            counts.append(np.array([len(ids)]))
        ids, counts = np.concatenate(found), np.concatenate(counts)
        starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[by_length], sizes[by_length] = np.cumsum(counts) - counts, counts
        return ids[np.arange(len(ids)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)], sizes

    def _segment_rows(self, words: list[str], lengths: np.ndarray, variants: np.ndarray,
                      numbers: np.ndarray, merged: list | None) -> tuple[np.ndarray, np.ndarray]:
        """Each row of the agenda holds the ranks of a word's possible merges; in
        every step each word makes its best one."""
        width = int(lengths.max())
        codes = np.frombuffer("".join([(" " + w).ljust(width) for w in words]).encode("utf-32-le"), "<u4").reshape(-1, width)
        part = np.where(codes == ord(_SPACE), -1, self._of_char[np.where(codes == ord(" "), ord(_SPACE), codes)])
        column = np.arange(width)
        part[column >= lengths[:, None]] = -2
        place = np.broadcast_to(column, part.shape).copy()
        agenda = np.full(part.shape, _NEVER)
        agenda[:, :-1] = self._offers(part[:, :-1], part[:, 1:], place[:, :-1], variants[:, None])
        parts, places, rows = np.full(part.shape, -2), np.zeros(part.shape, np.int64), np.arange(len(words))
        while len(rows):
            at = agenda.argmin(axis=1)
            best = agenda[np.arange(len(rows)), at]
            done = best == _NEVER
            if done.any():
                parts[rows[done], :part.shape[1]], places[rows[done], :part.shape[1]] = part[done], place[done]
                part, place, agenda, rows, variants, at, best = (x[~done] for x in (part, place, agenda, rows, variants, at, best))
                if not len(rows):
                    break
            # the merged part takes the place of the left one, what follows moves up
            each, behind = np.arange(len(rows)), column[:part.shape[1] - 1] > at[:, None]
            part, place, agenda = (np.where(behind, x[:, 1:], x[:, :-1]) for x in (part, place, agenda))
            part[each, at] = best
            if merged is not None:
                merged.append((numbers[rows], best << 32 | place[each, at]))
            last = part.shape[1] - 1
            right = np.where(at < last, part[each, np.minimum(at + 1, last)], -2)
            agenda[each, at] = self._offers(best, right, place[each, at], variants)
            left = np.flatnonzero(at > 0)
            before = at[left] - 1
            agenda[left, before] = self._offers(part[left, before], best[left], place[left, before], variants[left])
        inside = parts != -2
        flat, sizes = parts[inside], np.ones(int(inside.sum()), np.int64)
        other = (flat < 0) | (flat >= len(self._id_of_rank))
        ids = np.where(other, 0, self._id_of_rank[np.where(other, 0, flat)])
        if other.any():  # characters outside the vocabulary are written as bytes
            chars = np.take_along_axis(codes, places, axis=1)[inside][other]
            sizes[other] = 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)
            ids, other = np.repeat(ids, sizes), np.repeat(other, sizes)
            ids[other] = np.array(self._bytes)[np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), np.uint8)]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(inside.sum(axis=1)))]
        return ids, np.diff(ends)

    def _offers(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, variant: np.ndarray) -> np.ndarray:
        """Ranks of the merges of neighbouring parts, where there is one that isn't skipped."""
        key = np.where((left < 0) | (right < 0), -1, left * self._base + right)
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        rank = self._pair_ranks[at]
        return np.where((self._pairs[at] == key) & ~self._skips(rank, place, variant), rank, _NEVER)

    def _skips(self, rank: int | np.ndarray, place: int | np.ndarray, variant: int | np.ndarray) -> bool | np.ndarray:
        """Whether a keyed hash passes over the merge of this rank at this place."""
        h = (rank * 0x9E3779B1 + place * 0x85EBCA6B + variant * 0xC2B2AE3D + self._seed * 0x27D4EB2F) & 0xFFFFFFFF
        h = ((h ^ h >> 15) * 0x2C1B3C6D) & 0xFFFFFFFF
        h = ((h ^ h >> 12) * 0x297A2D39) & 0xFFFFFFFF
        return ((h ^ h >> 15) < self._cut) & (variant != _PLAIN)

    def _plain(self, words: Sequence[str], _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word its ids without dropout, then the merges made, as negative numbers."""
        merged = []
        ids, sizes = self.segment_all(words, np.full(len(words), _PLAIN), merged)
        owner = np.concatenate([np.repeat(np.arange(len(words)), sizes), *(o for o, _ in merged)])
        values = np.concatenate([ids, *(-1 - m for _, m in merged)])
        return values[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def encode(self, texts: Sequence[str], keys: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and the number of ids of each. Skips
        depend on a text's key and the place of the word. Words of which no merge
        is skipped have their code from the table."""
        self._table.trim()
        numbers, words = [], []
        for text in texts:
            parts = text.split(" ") if text else []
            if parts and (not parts[0] or "  " in text):  # a run of spaces belongs to the word after it
                parts = _with_gaps(parts)
            numbers += self._table.numbers(parts)
            words.append(len(parts))
        counts = np.array(words, dtype=np.int64)
        numbers, variant = np.array(numbers, dtype=np.int64), occurrences(keys, counts)
        known, sizes = self._table.codes(numbers)
        owner, merge = np.repeat(np.arange(len(numbers)), sizes), known < 0
        made, of = -1 - known[merge], owner[merge]
        again = np.unique(of[self._skips(made >> 32, made & 0xFFFFFFFF, variant[of])])
        ids, sizes = known[~merge], np.bincount(owner[~merge], minlength=len(numbers))
        if len(again):
            starts = np.cumsum(sizes) - sizes
            found, lengths = self.segment_all(self._table.words(numbers[again]), variant[again])
            starts[again], sizes[again] = len(ids) + np.cumsum(lengths) - lengths, lengths
            ids = np.concatenate([ids, found])[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        return ids, np.diff(ends)

    def decode(self, ids: Iterable[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self._texts.__getitem__, ids)).decode()[1:]


def _with_gaps(parts: list[str]) -> list[str]:
    """Join empty parts, which stand for repeated spaces, to the word that follows."""
    out, gap = [], ""
    for part in parts[:-1]:
        if part:
            out.append(gap + part)
            gap = ""
        else:
            gap += " "
    return [*out, gap + parts[-1]]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Where each slice of `texts` starts and its number of rows. After its first
    text a slice has less than _SLICE bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // _SLICE, prepend=-1))
    return zip(starts.tolist(), np.diff(starts, append=len(texts)).tolist())


@lru_cache(maxsize=1)
def _coder(*options) -> PieceCoder:
    """One coder per Python worker, so that its word table serves all its tasks."""
    return PieceCoder(*options)


def encode_documents(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 7) -> DataFrame:
    """Piece ids of each row of `docs` (doc_id, text): doc_id, n_pieces, pieces.

    One row per input row; repeated rows draw their skips anew. Null and empty texts have no
    pieces. Other columns are left out."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model_file, dropout, seed)
        for batch in batches:
            for at, rows in slices(batch.column(1)):
                doc_ids, texts, keys = batch.slice(at, rows).columns
                ids, counts = coder.encode([t or "" for t in texts.to_pylist()], keys.to_pylist())
                pieces = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(counts.astype(np.int32)), pieces],
                                                 ["doc_id", "n_pieces", "pieces"])

    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "epoch"), 24)
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    docs = docs.select("doc_id", "text", F.row_number().over(same).alias("epoch"))
    return docs.select(F.col("doc_id").cast("long"), "text", key).mapInArrow(
        coded, "doc_id long, n_pieces int, pieces array<int>")


def corpus_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of every document of the corpus."""
    return encode_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
