"""Hashes of all words of many texts at once, without an object for each word, and bitmaps of such hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIX = np.uint64(0xD6E8FEB86659FD93)
#: A random number for each byte, and the base of the powers by which places in a word are told apart.
_BYTES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at once.
_BLOCK = 1 << 20
_POWERS: list[np.ndarray] = []


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _powers(count: int) -> list[np.ndarray]:
    """The first powers of the base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < count:
        size = max(count, _BLOCK + 4096)
        factors = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64).repeat(size, axis=1)
        factors[:, 0] = 1
        _POWERS[:] = np.cumprod(factors, axis=1)
    return _POWERS


def hashed_words(text: bytes, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends (in bytes) of the words of ``text``, which are its runs of other bytes than ``separators``."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(inside[data].view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    hashes, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK)))
        first, last = starts[at], ends[until - 1]
        powers, inverse = _powers(last - first)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data[first:last]] * powers[: last - first])])
        begin = starts[at:until] - first
        hashes[at:until] = mixed((sums[ends[at:until] - first] - sums[begin]) * inverse[begin])
        at = until
    return hashes, starts, ends


#: Bits of a bitmap of hashes, as a power of two: 16 MB, whatever the number of hashes.
BITS = 27


def bitmap_of(rows: DataFrame, key: str | Column) -> np.ndarray:
    """A bitmap with a bit for each 64-bit ``key``, put together from parts of 4096 bytes."""
    place = F.shiftrightunsigned(key, 64 - BITS) + 1
    parts = rows.groupBy(F.bitmap_bucket_number(place).alias("part"))
    bitmap = np.zeros(1 << (BITS - 3), np.uint8)
    for r in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator():
        at = (r["part"] - 1) * 4096
        bitmap[at : at + 4096] = np.frombuffer(r["bits"], np.uint8)
    return bitmap


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set: always if the key was given, rarely if not."""
    at = keys >> np.uint64(64 - BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
