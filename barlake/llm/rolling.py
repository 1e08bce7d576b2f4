"""Vectorised rolling hashes and content-chosen anchors over arrays of units.

A unit is a byte or a word, given as a 64-bit value.  ``Prefix`` answers the
hash of any stretch of units in constant time from prefix sums, the same
stretch always hashing alike wherever it stands.  ``runs`` cuts the possible
window starts into runs that share one anchor: the smallest gram inside the
window, which depends on the window's content alone, so two equal windows
always pick the same anchor at the same place.
"""

from __future__ import annotations

import functools

import numpy as np

#: Units handled at once; positions must fit the low bits of a packed gram.
POSITION_BITS = 18
SLICE = 1 << POSITION_BITS

_BASE = 0x9E3779B97F4A7C15


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``length`` positions at least."""
    return _power_table(max(POSITION_BITS, length.bit_length()))


@functools.lru_cache(2)
def _power_table(bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full((1 << bits) + 1, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@functools.cache
def byte_values() -> np.ndarray:
    """One well-mixed 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Prefix:
    """Hashes of stretches of one array of units."""

    def __init__(self, units: np.ndarray):
        powers, self.inverse = _powers(len(units))
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * powers[: len(units)], out=self.sums[1:])

    def grams(self, length: int) -> np.ndarray:
        """The hash of the ``length`` units from every position on."""
        raw = self.sums[length:] - self.sums[:-length]
        raw *= self.inverse[: len(raw)]
        return mix(raw)

    def stretches(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of units ``start`` to ``end`` (exclusive), their number included."""
        raw = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mix(raw + (end - start).astype(np.uint64))


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each position and the ``width - 1`` after it."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def runs(prefix: Prefix, starts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that choose the same anchor.

    ``starts`` holds the positions, ascending, at which a whole window fits;
    the prefix covers at most ``SLICE`` units.
    Returns the anchor's gram hash, its position, and the first and last start
    of every run.
    """
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    grams = prefix.grams(gram)
    low = np.uint64(SLICE - 1)
    packed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_smallest_ahead(packed, window - gram + 1)[starts] & low).astype(np.int64)
    cut = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(starts) != 1)) + 1
    first = np.concatenate(([0], cut))
    last = np.concatenate((cut - 1, [len(starts) - 1]))
    at = anchor[first]
    return grams[at], at, starts[first], starts[last]


def window_starts(bounds: np.ndarray, window: int) -> np.ndarray:
    """All positions at which a window fits inside one of the stretches between ``bounds``."""
    fits = np.maximum(np.diff(bounds) - window + 1, 0)
    skipped = bounds[:-1] - np.concatenate(([0], np.cumsum(fits)[:-1]))
    return np.arange(fits.sum()) + np.repeat(skipped, fits)


_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts that lie end to end in ``data``: first bytes, ends, hashes, and each text's bounds in them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    hashes = Prefix(byte_values()[data]).stretches(starts, ends)
    return starts, ends, hashes, np.searchsorted(starts, bounds)
