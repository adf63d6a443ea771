"""Words of texts as 64-bit hashes, computed on whole Arrow columns at once.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D, so UTF-8 text needs no decoding. Equal words have equal hashes in every
process; 64 bits make a chance clash between two texts' words negligible.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_SPAN = 1 << 19  # bytes hashed at a time, so that the work arrays stay in the processor's cache

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of several texts in a row: text i owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_powers = {"up": np.ones(1, dtype=U64), "down": np.ones(1, dtype=U64)}


def _power_table(way: str, size: int) -> np.ndarray:
    """Powers of the hash base (``up``) or of its inverse modulo 2**64 (``down``)."""
    if len(_powers[way]) < size:
        factor = _BASE if way == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(size, 2 * _SPAN), factor, dtype=U64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps)
    return _powers[way]


def row_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``max_bytes`` together; a longer text gets a range of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start = stop


def hash_words(texts: pa.Array, lower_case: bool = False) -> Words:
    """Hash every word of every text; a null text has no words. ``lower_case`` folds A-Z only."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    first, last = int(offsets[0]), int(offsets[-1])
    if body is None or first == last:
        return Words(np.empty(0, dtype=U64), np.zeros(len(texts) + 1, dtype=np.int64))
    data = np.frombuffer(body, dtype=np.uint8)[first:last]
    offsets = offsets - first

    inside = _IN_WORD[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1

    hashes = np.empty(len(starts), dtype=U64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(starts, base + _SPAN))
        part = data[base : ends[j - 1]]
        part = (_LOWER[part] if lower_case else part).astype(U64) + U64(1)
        part *= _power_table("up", len(part))[: len(part)]
        sums = np.concatenate([np.zeros(1, dtype=U64), np.cumsum(part)])
        s, e = starts[i:j] - base, ends[i:j] - base
        hashes[i:j] = (sums[e] - sums[s]) * _power_table("down", len(part) + 1)[s]
        i = j
    return Words(mix(hashes), np.searchsorted(starts, offsets))


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring words; entry i covers words i to i + length - 1."""
    if len(words) < length:
        return np.empty(0, dtype=U64)
    up, down = _power_table("up", len(words)), _power_table("down", len(words))
    sums = np.concatenate([np.zeros(1, dtype=U64), np.cumsum(words * up[: len(words)])])
    return mix((sums[length:] - sums[:-length]) * down[: len(words) - length + 1] + U64(length))
