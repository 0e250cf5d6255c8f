"""Encode texts word by word, each distinct word once.

Subword encoders never join symbols across a word boundary, so a text's code is
the codes of its words in a row. Corpora repeat their words, so a table of the
words met so far saves nearly all of an encoder's work."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


class _Index(dict):
    """Numbers new keys in the order they are asked for."""

    def __init__(self):
        super().__init__()
        self.keys_in_order = []

    def __missing__(self, key):
        self[key] = n = len(self)
        self.keys_in_order.append(key)
        return n


class WordCodes:
    """Codes of words, kept for up to `limit` words and then begun anew.

    A word can have several codes, told apart by a variant from 0 to `variants`
    - 1. `encode(words, variants)` gives the ids of all these pairs in a row, and
    how many each has."""

    def __init__(self, encode: Callable[[list, np.ndarray], tuple[np.ndarray, np.ndarray]], variants: int = 1,
                 limit: int = 800_000):
        self._encode, self._variants, self._limit = encode, variants, limit
        self._clear()

    def _clear(self) -> None:
        self._index = _Index()
        self._ids, self._starts, self._sizes = (np.empty(0, np.int64) for _ in range(3))
        self._end = 0  # `_ids` has room after it, so that few additions copy the table

    def numbers(self, words: Iterable) -> list[int]:
        """The number of each word in the table, new ones included."""
        return list(map(self._index.__getitem__, words))

    def words(self, numbers: np.ndarray) -> list:
        """The words with these numbers."""
        return list(map(self._index.keys_in_order.__getitem__, numbers.tolist()))

    def codes(self, numbers: np.ndarray, variants: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered words in a row, and how many each word has."""
        grown = len(self._index) * self._variants - len(self._starts)
        if grown:
            self._starts = np.concatenate([self._starts, np.full(grown, -1)])
            self._sizes = np.concatenate([self._sizes, np.zeros(grown, np.int64)])
        slots = numbers * self._variants + variants
        new = np.unique(slots[self._starts[slots] < 0])
        if len(new):
            words = self._index.keys_in_order
            found, sizes = self._encode([words[i] for i in (new // self._variants).tolist()], new % self._variants)
            self._starts[new], self._sizes[new] = self._end + np.cumsum(sizes) - sizes, sizes
            start, self._end = self._end, self._end + len(found)
            if self._end > len(self._ids):
                self._ids = np.concatenate([self._ids[:start], np.empty(self._end + start // 2 - start, np.int64)])
            self._ids[start:self._end] = found
        sizes = self._sizes[slots]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[slots] - ends + sizes, sizes)
        return self._ids[at], sizes

    def trim(self) -> None:
        """Start anew where the table has passed its limit; call between batches."""
        if len(self._index) > self._limit:
            self._clear()
