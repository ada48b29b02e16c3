"""Counting quotient filters as bytes: sorted, compact and without loss.

A key of ``bits`` bits is first permuted, so that keys spread evenly, then cut into
a quotient and a remainder.  The filter keeps each remainder in whole bytes; which
quotient it belongs to is told by one bitmap that holds every quotient's number of
keys in unary.  Counts take one byte, larger ones eight more.  Since nothing is
hashed away, filters give back their keys, and sorted filters merge into one.
"""

from __future__ import annotations

import numpy as np

_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _shift(keys: np.ndarray, bits: int) -> np.ndarray:
    """Undoes itself, as the shift is at least half of the bits."""
    return keys ^ (keys >> np.uint64((bits + 1) // 2))


def permute(keys: np.ndarray, bits: int) -> np.ndarray:
    """Another order of all keys of ``bits`` bits, under 64."""
    for factor in _FACTORS:
        keys = _shift((keys * np.uint64(factor)) & np.uint64((1 << bits) - 1), bits)
    return keys


def restore(keys: np.ndarray, bits: int) -> np.ndarray:
    """The keys that :func:`permute` was given."""
    for factor in reversed(_FACTORS):
        keys = (_shift(keys, bits) * np.uint64(pow(factor, -1, 1 << 64))) & np.uint64((1 << bits) - 1)
    return keys


def _layout(n: int, bits: int) -> tuple[int, int]:
    """Bytes of a remainder, and bits of a quotient: few more than ``n`` of them."""
    width = max(0, -(-(bits - max(n, 1).bit_length()) // 8))
    return width, max(bits - 8 * width, 0)


def encode(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """The filter of ascending, different permuted keys and their counts."""
    n = len(keys)
    width, quotient_bits = _layout(n, bits)
    ends = np.zeros(n + (1 << quotient_bits), bool)
    ends[(keys >> np.uint64(8 * width)).astype(np.int64) + np.arange(n)] = True
    remainders = keys.astype("<u8").view(np.uint8).reshape(n, 8)[:, :width]
    large = counts > 255
    small = np.where(large, 0, counts).astype(np.uint8)
    parts = [np.array([n], "<i8"), np.packbits(ends), np.ascontiguousarray(remainders), small, counts[large].astype("<i8")]
    return b"".join(part.tobytes() for part in parts)


def decode(filter_bytes: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys of a filter, ascending, and their counts."""
    n = int(np.frombuffer(filter_bytes, "<i8", 1)[0])
    width, quotient_bits = _layout(n, bits)
    size = n + (1 << quotient_bits)
    at = 8 + (size + 7) // 8
    ends = np.unpackbits(np.frombuffer(filter_bytes, np.uint8, at - 8, 8), count=size)
    keys = np.zeros((n, 8), np.uint8)
    keys[:, :width] = np.frombuffer(filter_bytes, np.uint8, n * width, at).reshape(n, width)
    keys = keys.view("<u8").ravel() | ((np.flatnonzero(ends) - np.arange(n)).astype(np.uint64) << np.uint64(8 * width))
    counts = np.frombuffer(filter_bytes, np.uint8, n, at + n * width).astype(np.int64)
    counts[counts == 0] = np.frombuffer(filter_bytes, "<i8", -1, at + n * width + n)
    return keys, counts


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One pair of ascending keys and summed counts from several."""
    if len(filters) == 1:
        return filters[0]
    keys = np.concatenate([keys for keys, _ in filters])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(np.concatenate([counts for _, counts in filters])[order], first) if len(keys) else keys.astype(np.int64)
