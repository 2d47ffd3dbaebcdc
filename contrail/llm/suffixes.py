"""Suffix sorting and full-text search over integer sequences, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(values: np.ndarray, depth: int = 1, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by Larsson-Sadakane refinement.

    Suffixes are first grouped by their leading value, then every group that is
    still mixed is sorted by the group its members reach ``depth`` positions later,
    and the depth doubles.  Sorted groups are never touched again.

    ``depth`` says how many positions one value stands for (packed values overlap).
    With ``most``, suffixes are compared over that many positions only; those alike stay a group.
    Returns the suffixes in order and, by position, each suffix's group number (the
    place of the first member of its group).  The end of the sequence sorts first.
    """
    n = len(values)
    most = n if most is None else most
    order = np.argsort(values)
    ranks = np.empty(n, np.int64)
    if not n:
        return order, ranks
    leading = values[order]
    heads = np.flatnonzero(np.concatenate(([True], leading[1:] != leading[:-1])))
    sizes = np.diff(np.append(heads, n))
    ranks[order] = np.repeat(heads, sizes)
    places = np.flatnonzero(np.repeat(sizes > 1, sizes))
    while len(places) and depth < most:
        step = min(depth, most - depth)
        members = order[places]
        ahead = members + step
        reached = np.where(ahead < n, ranks[np.minimum(ahead, n - 1)] + 1, 0)
        keys = ranks[members] * (n + 1) + reached
        by_key = np.argsort(keys)
        keys, members = keys[by_key], members[by_key]
        order[places] = members
        heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(heads, len(places)))
        ranks[members] = np.repeat(places[heads], sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        depth += step
    return order, ranks


class FMIndex:
    """Full-text index of a sequence of small non-negative integers.

    Holds the Burrows-Wheeler transform as a wavelet tree (one bit vector with
    running counts per bit of the alphabet) and every ``sample``-th suffix position.
    """

    def __init__(self, values: np.ndarray, sample: int = 16):
        text = np.append(values.astype(np.int64) + 1, 0)
        order, _ = suffix_array(text)
        last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.last = last.astype(np.int32)
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit) & 1
            counts = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            zeros = len(last) - int(counts[-1])
            self.levels.append((bit, counts, zeros))
            last = np.concatenate((last[ones == 0], last[ones == 1]))
        self.sampled = order % sample == 0
        self.sample_rank = np.concatenate(([0], np.cumsum(self.sampled))).astype(np.int32)
        self.samples = order[self.sampled]

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        low, high = np.zeros_like(ends), ends
        for bit, counts, zeros in self.levels:
            is_one = ((symbols >> bit) & 1).astype(bool)
            low, high = (
                np.where(is_one, zeros + counts[at], at - counts[at]) for at in (low, high)
            )
        return high - low

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each pattern.

        ``patterns`` has one pattern per row, right-aligned; only the last
        ``lengths`` entries of a row count.  All patterns take each backward step together.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        for step in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            symbols = patterns[live, -step].astype(np.int64) + 1
            known = symbols < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            start = self.before[symbols]
            low[live], high[live] = start + self.rank(symbols, low[live]), start + self.rank(symbols, high[live])
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their places in sorted order."""
        found = np.empty(len(places), np.int64)
        places, open_, steps = places.copy(), np.arange(len(places)), 0
        while len(open_):
            here = self.sampled[places]
            found[open_[here]] = self.samples[self.sample_rank[places[here]]] + steps
            places, open_ = places[~here], open_[~here]
            symbols = self.last[places].astype(np.int64)
            places = self.before[symbols] + self.rank(symbols, places)
            steps += 1
        return found


#: Suffixes compared at once; what is read of them stays in a core's cache.
_STRIP = 1024


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before; at most ``most``.

    ``order`` may hold some of the suffixes only.
    """
    heads = np.lib.stride_tricks.sliding_window_view(np.pad(text, (0, most)), most)
    found = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _STRIP):
        strip = heads[order[start - 1 : start + _STRIP]]
        # The column added at the end differs always, so that equal heads count in full.
        differ = np.ones((len(strip) - 1, most + 1), bool)
        np.not_equal(strip[1:], strip[:-1], out=differ[:, :most])
        found[start : start + _STRIP] = differ.argmax(axis=1)
    # What was read beyond the end of the text does not count.
    found[1:] = np.minimum(found[1:], len(text) - np.maximum(order[1:], order[:-1]))
    return found
