"""Maximal repeats of a few texts, by a suffix array and the tree of its common-prefix intervals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Suffixes are first told apart by so many bytes, which leaves one of eight to mark the end of a text.
WORD = 7


def sorted_pairs(a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of numbers from 0 to ``most`` as sorted numbers, and the order they come in."""
    bits = most.bit_length()
    keys = (a.astype(np.int64) << bits) | b
    if 3 * bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    # With its place in the low bits a key is sorted by value, several times as fast as by reference.
    keys = (keys << bits) | np.arange(len(a))
    keys.sort()
    return keys >> bits, keys & ((1 << bits) - 1)


class SuffixArray:
    """All suffixes of ``texts``, put in an order in which those with a common beginning stand together.

    ``suffixes`` has their places in the joined texts. A suffix ends with its text. Equal parts are found by doubling:
    two places agree over 2h bytes if they do over h bytes, and again h bytes on. ``ranks`` has, for h = 7, 14, 28, ...,
    a number for every place that is the same for places that agree over h bytes.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        n = len(self.data)
        self.ends = np.repeat(self.starts + self.sizes, self.sizes)
        left = self.ends - np.arange(n)
        words = np.minimum(left, WORD).astype(np.uint64)
        for i in range(min(WORD, n)):
            words[: n - i] |= np.where(left[: n - i] > i, self.data[i:], 0).astype(np.uint64) << np.uint64(8 * (WORD - i))
        self.words = words

        order = np.argsort(words).astype(np.int32)
        # A place too near to the end of its text agrees with none.
        short = (left < WORD)[order]
        first = np.ones(n, bool)
        first[1:] = (np.diff(words[order]) != 0) | short[1:]
        self.suffixes, self.ranks = order, [self._numbered(first, order, np.empty(n, np.int32), np.arange(n, dtype=np.int32))]
        h = WORD
        while h < self.sizes.max(initial=0):
            rank = self.ranks[-1].copy()
            open_places = np.flatnonzero(~(first & np.append(first[1:], True)))
            if not len(open_places):
                break
            at = self.suffixes[open_places]
            ended = at + h >= self.ends[at]
            keys, sorting = sorted_pairs(rank[at], np.where(ended, 0, rank[np.minimum(at + h, n - 1)] + 1), n)
            at, ended = at[sorting], ended[sorting]
            self.suffixes[open_places] = at
            fresh = np.ones(len(at), bool)
            fresh[1:] = (np.diff(keys) != 0) | ended[1:]
            first[open_places] = fresh
            self.ranks.append(self._numbered(fresh, at, rank, open_places.astype(np.int32)))
            h *= 2

    @staticmethod
    def _numbered(first: np.ndarray, at: np.ndarray, rank: np.ndarray, places: np.ndarray) -> np.ndarray:
        rank[at] = places[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))] if len(at) else places
        return rank

    def agree(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Which of the places ``a`` and ``b`` agree over at least ``length`` bytes (a word or more)."""
        level = min((length // WORD).bit_length() - 1, len(self.ranks) - 1)
        rank, h, last = self.ranks[level], WORD << level, len(self.ends) - 1
        same = np.minimum(self.ends[a] - a, self.ends[b] - b) >= length
        for step in [*range(0, length - h, h), length - h]:
            same &= rank[np.minimum(a + step, last)] == rank[np.minimum(b + step, last)]
        return same

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Over how many bytes the different places ``a`` and ``b`` agree, pair by pair."""
        a, b, last, length = a.astype(np.int64), b.astype(np.int64), len(self.ends) - 1, np.zeros(len(a), np.int64)
        room = np.minimum(self.ends[a] - a, self.ends[b] - b)
        for level in [len(self.ranks) - 1, *reversed(range(len(self.ranks)))]:
            rank = self.ranks[level]
            same = (rank[np.minimum(a + length, last)] == rank[np.minimum(b + length, last)]) & (length < room)
            length += same * (WORD << level)
        # Byte for byte backwards, the first difference is the lowest bit.
        differing = (self.words[np.minimum(a + length, last)] ^ self.words[np.minimum(b + length, last)]).byteswap()
        equal = np.bitwise_count((differing & (~differing + np.uint64(1))) - np.uint64(1)) // 8
        return np.minimum(length + equal, room)


def common_prefix_intervals(prefixes: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Scan the common prefixes of neighbouring suffixes with a stack, and give the intervals of their tree.

    An interval is (length, first, last): all suffixes from ``first`` to ``last`` begin with the same ``length`` bytes,
    and no suffix beside them does. Inner intervals come before those around them.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*prefixes, 0]):
        first = i
        while stack and stack[-1][0] > length:
            inner, first = stack.pop()
            yield inner, first, i
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(array: SuffixArray, min_bytes: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every repeat of at least ``min_bytes`` that grows neither way without losing an occurrence.

    Each comes as its length and the places of all its occurrences.
    """
    places = array.suffixes
    near = array.agree(places[:-1], places[1:], min_bytes)
    # What stands before a suffix; a text's beginning is like nothing else.
    before = np.where(places > 0, array.data[places - 1], 0).astype(np.int64)
    at_start = np.isin(places, array.starts)
    before[at_start] = 256 + places[at_start]
    differs = near & (before[:-1] != before[1:])
    group = np.cumsum(np.append(True, ~near)) - 1
    diverse = np.bincount(group[:-1][differs], minlength=group[-1] + 1 if len(group) else 0) > 0
    bounds = np.append(np.flatnonzero(np.append(True, ~near)), len(places))
    wanted = np.flatnonzero(near & diverse[group[:-1]])
    prefixes = np.zeros(len(near), np.int64)
    prefixes[wanted] = array.common_prefix(places[wanted], places[wanted + 1])
    for g in np.flatnonzero(diverse):
        first, end = bounds[g], bounds[g + 1]
        own = places[first:end]
        changes = np.append(0, np.cumsum(differs[first : end - 1]))
        for length, i, j in common_prefix_intervals(prefixes[first : end - 1].tolist()):
            if changes[j] > changes[i]:
                yield length, own[i : j + 1]


def covered_spans(texts: Sequence[bytes], copies: Sequence[int], min_bytes: int) -> list[tuple[int, int, int]]:
    """What maximal repeats cover, as (number of the text, start, end) in order.

    A text that stands for several ``copies`` is a repeat as a whole.
    """
    array = SuffixArray(texts)
    reach = np.zeros(len(array.ends) + 1, np.int64)
    for length, places in maximal_repeats(array, min_bytes):
        reach[places] = np.maximum(reach[places], places + length)
    whole = (np.asarray(copies) > 1) & (array.sizes >= min_bytes)
    reach[array.starts[whole]] = (array.starts + array.sizes)[whole]
    covered = np.maximum.accumulate(reach) > np.arange(len(reach))
    # A span ends where cover does, and where its text does.
    edge = np.ones(len(reach), bool)
    edge[1:] = covered[1:] != covered[:-1]
    edge[array.starts] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1][covered[edges[:-1]]], edges[1:][covered[edges[:-1]]]
    text = np.searchsorted(array.starts, starts, "right") - 1
    return list(zip(text.tolist(), (starts - array.starts[text]).tolist(), (ends - array.starts[text]).tolist()))
