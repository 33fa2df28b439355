"""Greedy string tiling for a pair of word sequences.

Implements the running Karp-Rabin variant from Wise, "String similarity via greedy string tiling and running
Karp-Rabin matching" (1993): long matches are found first, and the search length is halved when none remain.
"""

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

from rosterpost.llm.arrays import lengths_to_offsets, find_runs
from rosterpost.llm.words import RollingHash


class Tile(NamedTuple):
    """A run of words common to both sequences, with its start index in each."""

    item_start: int
    text_start: int
    n_words: int


class _Sequence:
    def __init__(self, words: np.ndarray):
        self.words = words
        self.is_free = np.ones(len(words), bool)
        self._hashes = RollingHash(words)

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return the start index and hash of each window of ``length`` words that overlaps no tile."""
        free_prefix_sums = lengths_to_offsets(self.is_free)
        starts = np.flatnonzero(
            free_prefix_sums[length:] - free_prefix_sums[:-length] == length
        )
        return zip(starts.tolist(), self._hashes.of(starts, length).tolist())


def _unmarked_match_mask(
    item: _Sequence, text: _Sequence, i: int, t: int, length: int
) -> np.ndarray:
    """Return a mask of the equal, unmarked word pairs in the ``length``-word windows starting at ``i`` and ``t``."""
    item_slice = slice(i, i + length)
    text_slice = slice(t, t + length)
    return (
        (item.words[item_slice] == text.words[text_slice])
        & item.is_free[item_slice]
        & text.is_free[text_slice]
    )


def _maximal_matches(
    item: _Sequence, text: _Sequence, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, item_start, text_start)`` for maximal unmarked matches of at least ``search_length`` words."""
    item_starts_by_hash = defaultdict(list)
    for i, window_hash in item.free_windows(search_length):
        item_starts_by_hash[window_hash].append(i)
    diagonal_ends = {}
    for t, window_hash in (
        text.free_windows(search_length) if item_starts_by_hash else ()
    ):
        for i in item_starts_by_hash.get(window_hash, ()):
            if t >= diagonal_ends.get(t - i, 0):
                match_mask = _unmarked_match_mask(
                    item, text, i, t, min(len(item.words) - i, len(text.words) - t)
                )
                length = (
                    len(match_mask) if match_mask.all() else int(match_mask.argmin())
                )
                diagonal_ends[t - i] = t + length
                yield -length, i, t


def greedy_tiles(
    item_words: np.ndarray, text_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Return non-overlapping matches of at least ``min_match`` words, longest first, then by start index."""
    item = _Sequence(item_words)
    text = _Sequence(text_words)
    tiles = []
    search_length = min(len(item_words), len(text_words))
    while search_length >= min_match and item.is_free.sum() >= min_match:
        matches = list(_maximal_matches(item, text, search_length))
        heapify(matches)
        while matches:
            neg_length, i, t = heappop(matches)
            length = -neg_length
            match_mask = _unmarked_match_mask(item, text, i, t, length)
            if length >= search_length and match_mask.all():
                item.is_free[i : i + length] = text.is_free[t : t + length] = False
                tiles.append(Tile(i, t, length))
                continue
            # A longer tile overlaps this match, so requeue the remaining unmarked runs.
            for start, end in np.transpose(
                find_runs(match_mask, np.array([0, length]))
            ).tolist():
                if end - start >= search_length:
                    heappush(matches, (start - end, i + start, t + start))
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles
