"""Array tools for texts: hashes of byte slices, exact grouping of equal slices, window minimisers.

Hashes here only route and order work. Wherever equality decides a result, the bytes themselves
are compared.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
POSITION_BITS = 24
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64, for positions below ``size``."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, 1 << 16)
        with np.errstate(over="ignore"):
            for name, base in (("_powers", MULTIPLIER), ("_inverses", pow(MULTIPLIER, -1, 1 << 64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                globals()[name] = np.cumprod(table, out=table)
    return _powers, _inverses


def mix(value: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits, in place."""
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    return value


class SliceHasher:
    """Hashes any slice of one byte string in constant time from prefix sums."""

    def __init__(self, data: bytes):
        raw = np.frombuffer(data, np.uint8).astype(np.uint64)
        powers, self._inverse = _power_tables(len(raw) + 1)
        raw += np.uint64(1)
        raw *= powers[:len(raw)]
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(raw, out=self._sums[1:])

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        value = self._sums[stop]
        value -= self._sums[start]
        value *= self._inverse[start]
        return mix(value)


def first_equal_slice(data: bytes, start: np.ndarray, stop: np.ndarray, part: np.ndarray) -> np.ndarray:
    """For each slice, the index of the first slice with the same bytes.

    ``part`` numbers the string that a slice lies in; neighbouring slices of a part overlap, so
    their comparison is done once over the whole stretch that matches. Slices whose hashes agree
    but whose bytes do not are told apart by comparing the bytes of every slice.
    """
    if not len(start):
        return np.zeros(0, np.int64)
    hashes = SliceHasher(data).hashes(start, stop)
    order = np.argsort(hashes)
    ranked = hashes[order]
    heads = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    first = np.empty(len(start), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    later = np.flatnonzero(first != np.arange(len(first)))
    if len(later):
        source = first[later]
        breaks = ((np.diff(later) != 1) | (np.diff(source) != 1) | (np.diff(part[later]) != 0)
                  | (np.diff(part[source]) != 0))
        begins = np.concatenate(([0], np.flatnonzero(breaks) + 1))
        ends = np.append(begins[1:], len(later)) - 1
        for a, b, c, d in zip(start[later[begins]].tolist(), stop[later[ends]].tolist(),
                              start[source[begins]].tolist(), stop[source[ends]].tolist()):
            if data[a:b] != data[c:d]:
                seen: dict[bytes, int] = {}
                return np.fromiter((seen.setdefault(data[x:y], i) for i, (x, y) in
                                    enumerate(zip(start.tolist(), stop.tolist()))), np.int64, len(start))
    return first


def minimiser_runs(grams: np.ndarray, valid: np.ndarray, width: int,
                   frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows that share a minimiser: first window, last window, minimiser position.

    Window ``i`` spans ``width`` grams from position ``i``; its minimiser is the leftmost gram of
    the smallest hash. Grams marked in the ``frequent`` table come last in the order, so windows
    around a very common passage gather at the rarer text beside it.
    """
    if len(grams) < width or not valid.any():
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    low = np.uint64((1 << POSITION_BITS) - 1)
    key = ((grams >> np.uint64(1)) & ~low) | np.arange(len(grams), dtype=np.uint64)
    if frequent is not None:
        key |= frequent[grams & np.uint64(len(frequent) - 1)].astype(np.uint64) << np.uint64(63)
    span, least = 1, key
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(key) - width + 1], least[width - span:])
    windows = np.flatnonzero(valid[:len(least)])
    anchor = (least[windows] & low).astype(np.int64)
    begins = np.concatenate(([0], np.flatnonzero((np.diff(windows) != 1) | (np.diff(anchor) != 0)) + 1))
    ends = np.append(begins[1:], len(windows)) - 1
    return windows[begins], windows[ends], anchor[begins]


def join_equal_runs(grams: np.ndarray, part: np.ndarray, low: np.ndarray, high: np.ndarray,
                    anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring runs of one part whose minimisers are equal grams.

    Where a text repeats one word or letter, each window has a minimiser of its own, and a run would hold one window.
    """
    if not len(low):
        return low, high, anchor
    breaks = (grams[anchor[1:]] != grams[anchor[:-1]]) | (low[1:] != high[:-1] + 1) | (part[low[1:]] != part[low[:-1]])
    begins = np.concatenate(([0], np.flatnonzero(breaks) + 1))
    return low[begins], high[np.append(begins[1:], len(low)) - 1], anchor[begins]


def union_spans(owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or touching spans of each owner; returns owner, start and stop in order."""
    if not len(owner):
        return owner, start, stop
    room = int(stop.max()) + 2
    left, right = owner * room + start, owner * room + stop
    order = np.argsort(left)
    left, right = left[order], np.maximum.accumulate(right[order])
    begins = np.concatenate(([0], np.flatnonzero(left[1:] > right[:-1]) + 1))
    ends = np.append(begins[1:], len(left)) - 1
    who = left[begins] // room
    return who, left[begins] - who * room, right[ends] - who * room


def runs_of(value: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch with one value in one part."""
    begins = np.concatenate(([0], np.flatnonzero((np.diff(value) != 0) | (np.diff(part) != 0)) + 1))
    return begins, np.append(begins[1:], len(value)) - 1


def spread(entry: np.ndarray, string: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Join entries to the verdicts of their strings: entry numbers and verdict numbers.

    ``entry`` holds the string of each entry, ``string`` the ordered string of each verdict.
    """
    heads = np.searchsorted(string, np.arange(size + 1))
    times = np.diff(heads)[entry]
    which = np.repeat(np.arange(len(entry)), times)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(heads[entry], times)
