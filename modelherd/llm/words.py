"""Words of UTF-8 texts as 64-bit hashes, computed for whole blocks of texts at once.

A word is a maximal run of bytes other than space and the control characters 0x09 to
0x0D; A to Z are lower-cased. The hash of a word is a sum over its bytes of fixed random
coefficients by position, so equal words have equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_draw = np.random.default_rng(20)
_COEFFICIENTS = _draw.integers(1, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)
_LOWER[_SPACE] = 0
_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def binary_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of a binary Arrow column without copying; null slots are empty."""
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), bounds.astype(np.int64)


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, bytes and bounds from 0.

    A text longer than ``size`` is a block of its own.
    """
    data, bounds = binary_values(column)
    first, last = 0, len(bounds) - 1
    while first < last:
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (with the total at the end).

    With ``prefix``, only a word's first so many bytes count.
    """
    space = _SPACE[data]
    start = ~space
    start[1:] &= space[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    start[first] = ~space[first]
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    factor = _COEFFICIENTS[place & 0xFFFF]
    if place[np.argmax(place)] > 0xFFFF:
        factor = factor + (place >> 16).astype(np.uint64) * _MIX[0]
    if prefix:
        factor[place >= prefix] = 0
    sums = np.add.reduceat(_LOWER[data[starts[0]:]] * factor, starts - starts[0])
    return mix(sums), np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as its one shingle; a text without
    words has none.
    """
    words, offsets = word_hashes(data, bounds)
    odd = [mix(np.array([k + 1], np.uint64))[0] | np.uint64(1) for k in range(size)]
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k:len(runs) + k] * odd[k]
    runs = mix(runs)
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= size:
            found = np.sort(runs[a:b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            short = (words[a:b] * np.array(odd[:b - a], np.uint64)).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
