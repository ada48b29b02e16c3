"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``.  Texts
are handled in slices of a few megabytes, so memory follows the slice (or the
longest single text), never the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTERS = _LOWER.copy()
_LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 32
_ALNUM = _LETTERS.copy()
_ALNUM[48:58] = np.arange(48, 58)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = made[0], made[1]
    return _powers


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, row offsets) of successive slices."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def letters_only(data: np.ndarray) -> np.ndarray:
    """The bytes in lower case, with ASCII digits and punctuation as spaces."""
    return _LETTERS[data]


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """The bytes in lower case, with ASCII punctuation as spaces."""
    return _ALNUM[data]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start, and each text's range in that list."""
    space = _SPACE[data]
    after_space = np.ones(len(data) + 1, bool)
    after_space[1:] = space
    after_space[offsets] = True
    starts = np.flatnonzero(~space & after_space[: len(data)])
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each text's range in that list."""
    starts, ranges = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), ranges
    power, inverse = powers_to(len(data))
    sums = np.add.reduceat(_BYTE[data] * power[: len(data)], starts)
    return mix(sums * inverse[starts]), ranges


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; a shorter text is one run."""
    if not len(words):
        return words
    n = min(n, len(words))
    count = len(words) - n + 1
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = mix(total + words[k : k + count])
    return total
