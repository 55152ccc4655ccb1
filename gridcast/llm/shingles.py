"""Hashes of the word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True
_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BYTE[_GAP] = 0
_PLACE = _random.integers(1, 1 << 63, 1 << 12, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of the texts, and the number of words of each text."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    gap = _GAP[data]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    # Sum of byte value times place value; gaps after a word add nothing.
    data, starts = data[starts[0]:], starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    value = _BYTE[data] * (_PLACE[place & 4095] + (place >> 12).astype(np.uint64) * np.uint64(2))
    return mix(np.add.reduceat(value, starts)), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their number per text.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    first = np.cumsum(counts) - counts
    number = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.repeat(first - (np.cumsum(number) - number), number) + np.arange(number.sum())
    length = np.repeat(np.minimum(counts, width), number)
    out = length.astype(np.uint64)
    for k in range(width):
        inside = k < length
        word = words[np.where(inside, at + k, 0)] if len(words) else words
        out = np.where(inside, mix(out ^ word) + np.uint64(k), out)
    return out, number


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes per text, in chunks of (index of the first text, sets)."""
    chunk: list[bytes] = []
    size = start = 0
    for i, text in enumerate(texts):
        chunk.append((text.as_py() or "").encode("utf-8", "replace"))
        size += len(chunk[-1])
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            hashes, number = shingle_hashes(*word_hashes(chunk), width)
            yield start, [np.unique(h) for h in np.split(hashes, np.cumsum(number)[:-1])]
            chunk, size, start = [], 0, i + 1
