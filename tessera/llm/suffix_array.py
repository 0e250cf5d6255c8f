"""Suffix arrays and common prefixes of symbol arrays, in numpy."""

from __future__ import annotations

import numpy as np

#: Symbols that the first sort looks at; nine bits each fill a 64-bit key.
_FIRST = 7
#: Prefixes that are left when the others have ended are compared one by one.
_FEW = 50


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of `data` (values 0 to 510) in order.

    Suffixes are sorted by their first symbols, then groups that are still
    equal are refined by the rank of the suffix behind the compared part, which
    doubles that part each time. Suffixes that stand alone aren't touched again."""
    n = len(data)
    padded = np.append(data.astype(np.int64) + 1, np.zeros(_FIRST, np.int64))
    key = np.zeros(n, dtype=np.int64)
    for i in range(_FIRST):
        key = key << 9 | padded[i:i + n]
    order = np.argsort(key, kind="stable")
    rank, places, step = np.zeros(n, dtype=np.int64), np.arange(n), _FIRST
    key = key[order]
    while len(places):
        # a group's rank is the place of its first member
        new = np.append(True, key[1:] != key[:-1])
        first = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
        members = order[places]
        rank[members] = first
        alone = new & np.append(new[1:], True)
        places, members, first = places[~alone], members[~alone], first[~alone]
        behind = members + step
        key = first * (n + 1) + np.where(behind < n, rank[np.minimum(behind, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        order[places], key, step = members[by_key], key[by_key], step * 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix in `order` shares with the one before.

    By Kasai's observation the length for the next text position is at least one
    less. It is exactly that where the symbols before both suffixes agree, so
    only the other positions are compared, all of them at once."""
    n, small = len(data), np.int32 if len(data) < 2 ** 30 else np.int64
    before = np.full(n, -1, dtype=small)
    before[order[1:]] = order[:-1]
    at = np.arange(n, dtype=small)
    # the symbol before each suffix; none agrees with what is before the first
    left = np.append(np.int16(-1), data[:-1].astype(np.int16)) if n else data
    inner = (before > 0) & (at > 0) & (left == left[before])
    length = np.zeros(n, dtype=small)
    active = np.flatnonzero(~inner & (before >= 0)).astype(small)
    i, j = active, before[active]
    while len(active) > _FEW:
        inside = np.maximum(i, j) < n
        active, i, j = active[inside], i[inside], j[inside]
        same = data[i] == data[j]
        active, i, j = active[same], i[same] + small(1), j[same] + small(1)
        length[active] = i - active
    for a, i, j in zip(active.tolist(), i.tolist(), j.tolist()):  # long prefixes, each in one go
        rest = n - max(i, j)
        differs = data[i:i + rest] != data[j:j + rest]
        length[a] = i - a + (int(differs.argmax()) if differs.any() else rest)
    reach = np.maximum.accumulate(np.where(inner, small(0), length + at)) - at
    return np.where(before >= 0, reach, 0)[order]
