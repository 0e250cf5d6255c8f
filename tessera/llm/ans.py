"""Range asymmetric numeral systems for arrays of token ids, in numpy.

One frequency table serves all blocks of a segment. A block holds the tokens of
LANES interleaved coders; blocks are independent of each other, so all blocks of
a segment are encoded and decoded side by side, and any one can be read alone
from its checkpoint (coder states and word offset) and verified by its checksum."""

from __future__ import annotations

import zlib

import numpy as np

#: Frequencies add up to 2 ** PRECISION; more distinct tokens than that raise it.
PRECISION = 18
#: Coders per block and tokens per coder.
LANES, STEPS = 32, 512

_U = np.uint64
_LOW = _U(1) << _U(31)


def frequency_table(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens and frequencies of at least 1 that add up to a power of two."""
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    total = 1 << max(PRECISION, int(len(symbols) - 1).bit_length() + 1)
    freqs = np.maximum(1, counts * (total - len(symbols)) // counts.sum())
    order = np.argsort(-freqs, kind="stable")
    freqs[order[0]] += total - freqs.sum()
    return symbols, freqs


def encode(tokens: np.ndarray) -> dict:
    """The fields of a segment that holds `tokens` (at least one; ids of a vocabulary,
    as lookup tables reach up to the largest)."""
    symbols, freqs = frequency_table(tokens)
    bits = _U(int(freqs.sum()).bit_length() - 1)
    size = LANES * min(STEPS, -(-len(tokens) // LANES))
    blocks = -(-len(tokens) // size)
    padded = np.full(blocks * size, np.argmax(freqs), dtype=np.int64)
    numbers = np.zeros(symbols[-1] + 1, dtype=np.int64)
    numbers[symbols] = np.arange(len(symbols))
    padded[:len(tokens)] = numbers[tokens]
    steps = padded.reshape(blocks, -1, LANES).transpose(1, 0, 2)
    freq, start = freqs.astype(_U), (np.cumsum(freqs) - freqs).astype(_U)

    state = np.full((blocks, LANES), _LOW)
    words = np.empty((len(steps), blocks, LANES), dtype=np.uint32)
    written = np.empty(words.shape, dtype=bool)
    for t in range(len(steps) - 1, -1, -1):
        f, c = freq[steps[t]], start[steps[t]]
        full = state >= f << (_U(63) - bits)
        words[t], written[t] = state & _U(0xFFFFFFFF), full
        state = np.where(full, state >> _U(32), state)
        whole = state // f
        state = (whole << bits) + state - whole * f + c
    written = written.transpose(1, 0, 2)
    stream, counts = words.transpose(1, 0, 2)[written], written.sum(axis=(1, 2))
    ends = np.cumsum(counts)
    sums = [zlib.crc32(stream[e - n:e].tobytes()) for e, n in zip(ends, counts)]
    return {"n_tokens": len(tokens), "symbols": symbols.astype("<u4").tobytes(), "freqs": freqs.astype("<u4").tobytes(),
            "states": state.astype("<u8").tobytes(), "offsets": (ends - counts).astype("<u4").tobytes(),
            "checksums": np.array(sums, dtype="<u4").tobytes(), "words": stream.astype("<u4").tobytes()}


def decode(segment: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """The tokens of blocks `first` to `last` (excluded; all by default).

    Raises ValueError where a block's bytes don't match its checksum."""
    symbols, freqs = (np.frombuffer(segment[k], "<u4").astype(np.int64) for k in ("symbols", "freqs"))
    bits = _U(int(freqs.sum()).bit_length() - 1)
    slots = np.repeat(np.arange(len(symbols), dtype=np.int32), freqs)
    freq, start = freqs.astype(_U), (np.cumsum(freqs) - freqs).astype(_U)
    words, offsets = np.frombuffer(segment["words"], "<u4"), np.frombuffer(segment["offsets"], "<u4").astype(np.int64)
    sums, ends = np.frombuffer(segment["checksums"], "<u4"), np.append(offsets[1:], len(words))
    n, size = segment["n_tokens"], LANES * min(STEPS, -(-segment["n_tokens"] // LANES))
    last = len(offsets) if last is None else last
    for b in range(first, last):
        if zlib.crc32(words[offsets[b]:ends[b]].tobytes()) != sums[b]:
            raise ValueError(f"block {b} is damaged")
    state = np.frombuffer(segment["states"], "<u8").astype(_U).reshape(-1, LANES)[first:last]
    at, words = offsets[first:last, None], np.append(words, np.uint32(0)).astype(_U)
    out = np.empty((size // LANES, last - first, LANES), dtype=np.int32)
    mask = (_U(1) << bits) - _U(1)
    for t in range(len(out)):
        slot = state & mask
        s = out[t] = slots[slot.astype(np.int64)]
        state = freq[s] * (state >> bits) + slot - start[s]
        read = state < _LOW
        place = np.cumsum(read, axis=1)
        state = np.where(read, state << _U(32) | words[np.where(read, at + place - 1, -1)], state)
        at = at + place[:, -1:]
    tokens = symbols[out.transpose(1, 0, 2).reshape(-1)]
    return tokens[:max(0, min(n, last * size) - first * size)]
