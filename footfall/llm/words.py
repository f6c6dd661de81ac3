"""Words of whole texts as 64-bit hashes, many texts at a time in numpy.

A word is a run of bytes other than the six ASCII white-space characters.  A
sequence hashes to the sum of its items times powers of an odd number, modulo
2^64, so any stretch of an array is hashed from two running totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
BYTES = np.random.default_rng(20_111).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = BYTES.copy()
_FOLDED[65:91] = BYTES[97:123]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

# Texts are taken together until they have this many bytes; a longer text stands alone.
# Hashing takes some 50 bytes of memory for each, which a worker keeps for its next task.
SLICE_BYTES = 1 << 19
SLICE_TEXTS = 1 << 12


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 20), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits; different numbers stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def running_hash(items: np.ndarray) -> np.ndarray:
    """Running totals from which ``stretch_hash`` takes the hash of any stretch of ``items``."""
    totals = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * powers(_BASE, len(items)), out=totals[1:])
    return totals


def stretch_hash(totals: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``start`` up to ``end``, wherever they lie."""
    return mixed((totals[end] - totals[start]) * powers(_INVERSE, len(totals))[start] + (end - start).astype(np.uint64))


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts, and where each text starts and the last ends."""

    data: np.ndarray
    bounds: np.ndarray


def texts(column: pa.Array) -> Texts:
    """The texts of an Arrow column without copying; NULL counts as empty."""
    column = pc.fill_null(column, "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    bounds = np.frombuffer(column.buffers()[1], np.int64 if large else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return Texts(np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds)


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch of texts into slices of at most ``size`` bytes or one text, as pairs of text numbers."""
    lo = 0
    while lo < len(bounds) - 1:
        hi = int(np.searchsorted(bounds, bounds[lo] + size, "right")) - 1
        hi = min(max(hi, lo + 1), lo + SLICE_TEXTS, len(bounds) - 1)
        yield lo, hi
        lo = hi


class Words(NamedTuple):
    """Words of several texts: hashes, byte positions, and the number of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False) -> Words:
    """The words of texts that lie between ``bounds`` in ``data``; ``fold_case`` lower-cases A to Z."""
    base = int(bounds[0])
    data, bounds = data[base : int(bounds[-1])], bounds - base
    n = len(data)
    word = ~_SPACES[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    inner = bounds[(bounds > 0) & (bounds < n)]
    opens[inner] = word[inner]
    closes[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    totals = running_hash((_FOLDED if fold_case else BYTES)[data])
    return Words(stretch_hash(totals, starts, ends), starts + base, ends + base, np.searchsorted(starts, bounds))
