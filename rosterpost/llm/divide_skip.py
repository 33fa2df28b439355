"""T-occurrence search over the inverted lists of a bounded block of sets.

The algorithms are MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient merging and filtering
algorithms for approximate string searches" (2008). A set is a sorted array of fingerprints.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from rosterpost.llm.arrays import lengths_to_offsets, owners

# The paper's coefficient for probe cost relative to merge cost; it is low because probes are batched.
MU = 0.0005
_PROBE_BATCH_SIZE = 1 << 15


def ceil_fraction(sizes: np.ndarray | int, fraction: Fraction) -> np.ndarray | int:
    """Return ``ceil(sizes * fraction)`` using exact integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def merge_skip(
    entries: Sequence[int], spans: Iterable[tuple[int, int]], min_occurrences: int
) -> dict[int, int]:
    """Return counts for values found in at least ``min_occurrences`` of the sorted lists ``entries[start:end]``."""
    heap = [(entries[start], start, end) for start, end in spans]
    heapify(heap)
    counts = {}
    while len(heap) >= min_occurrences:
        min_value = heap[0][0]
        popped = []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) == min_occurrences == 1:
            # Values below the next list head occur only in this list.
            _, pos, end = popped[0]
            next_candidate = heap[0][0] if heap else math.inf
            counts.update(
                dict.fromkeys(
                    entries[pos : bisect_left(entries, next_candidate, pos, end)], 1
                )
            )
        elif len(popped) >= min_occurrences:
            counts[min_value] = len(popped)
            next_candidate = min_value + 1
        else:
            # A value below the heads of all but ``min_occurrences - 1`` lists cannot occur often enough.
            popped += [heappop(heap) for _ in range(min_occurrences - 1 - len(popped))]
            next_candidate = heap[0][0]
        for _, pos, end in popped:
            if (pos := bisect_left(entries, next_candidate, pos, end)) < end:
                heappush(heap, (entries[pos], pos, end))
    return counts


class InvertedIndex:
    """Maps each fingerprint to a posting list: the sorted IDs of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        fingerprints = np.concatenate(sets)
        order = np.argsort(fingerprints, kind="stable")
        self._terms, lengths = np.unique(fingerprints, return_counts=True)
        self._bounds = lengths_to_offsets(lengths)
        self._entries = owners(lengths_to_offsets(self.sizes))[order]
        # Encode (list ID, set ID) pairs as ascending integers so that one call can probe many lists.
        self._codes = owners(self._bounds) * len(sets) + self._entries

    def search(
        self, query: np.ndarray, min_overlap: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return IDs of sets in ``candidate_mask`` that meet their ``min_overlap`` (at least 1) with the query."""
        list_ids = np.searchsorted(self._terms, query)
        list_ids = list_ids[list_ids < np.searchsorted(self._terms, query, "right")]
        eligible = candidate_mask & (
            min_overlap <= np.minimum(self.sizes, len(list_ids))
        )
        if not eligible.any():
            return np.flatnonzero(eligible)

        min_occurrences = int(min_overlap[eligible].min())
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        n_long = min(
            int(min_occurrences / (MU * math.log2(lengths.max()) + 1)),
            min_occurrences - 1,
        )
        list_ids = list_ids[np.argsort(-lengths)]
        long_lists = list_ids[:n_long][::-1]
        short_lists = list_ids[n_long:]

        spans = zip(
            self._bounds[short_lists].tolist(), self._bounds[short_lists + 1].tolist()
        )
        counts = merge_skip(memoryview(self._entries), spans, min_occurrences - n_long)
        candidates = np.fromiter(counts, np.int64)
        allowed_misses = (
            np.fromiter(counts.values(), np.int64) + n_long - min_overlap[candidates]
        )
        viable = eligible[candidates] & (allowed_misses >= 0)
        return self._probe(long_lists, candidates[viable], allowed_misses[viable])

    def _probe(
        self, list_ids: np.ndarray, candidates: np.ndarray, allowed_misses: np.ndarray
    ) -> np.ndarray:
        """Binary-search the posting lists and return candidates missing from at most ``allowed_misses`` of them."""
        while len(list_ids) and len(candidates):
            batch, list_ids = np.split(
                list_ids, [max(1, _PROBE_BATCH_SIZE // len(candidates))]
            )
            targets = batch[:, None] * len(self.sizes) + candidates
            misses = (
                self._codes.take(np.searchsorted(self._codes, targets), mode="clip")
                != targets
            ).sum(0)
            viable = misses <= allowed_misses
            candidates = candidates[viable]
            allowed_misses = (allowed_misses - misses)[viable]
        return candidates


class JaccardIndex:
    """Indexes the sets in ``members`` by their symmetric difference from the fingerprints most of them share.

    The posting list of a majority fingerprint stores the members that lack it, so no list covers more than
    half of them, and all lists are short for near-duplicates. This encoding preserves the symmetric difference
    between any two sets; their required overlap just drops by half of their combined size reduction.
    """

    def __init__(self, sets: Sequence[np.ndarray], members: np.ndarray):
        self.members = members
        member_sets = [sets[member] for member in members]
        terms, doc_freqs = np.unique(np.concatenate(member_sets), return_counts=True)
        self._usual = terms[2 * doc_freqs > len(member_sets)]
        self._sizes = np.array(list(map(len, member_sets)))
        self._lists = InvertedIndex(list(map(self._difference, member_sets)))
        self._shrunk = self._sizes - self._lists.sizes

    def _difference(self, fingerprints: np.ndarray) -> np.ndarray:
        return np.setxor1d(fingerprints, self._usual, assume_unique=True)

    def similar(
        self, query: np.ndarray, threshold: Fraction, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return members in ``candidate_mask`` whose Jaccard similarity to the query is at least ``threshold``."""
        difference = self._difference(query)
        candidate_mask = candidate_mask[self.members]
        min_overlap = ceil_fraction(
            self._sizes + len(query), threshold / (1 + threshold)
        )
        min_overlap -= (self._shrunk + len(query) - len(difference)) // 2
        is_similar = candidate_mask & (min_overlap <= 0)
        is_similar[
            self._lists.search(difference, min_overlap, candidate_mask & ~is_similar)
        ] = True
        return self.members[is_similar]


class _UnvisitedSets:
    """Tracks unvisited sets, rebuilding the index whenever their count halves to keep posting lists short."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self.is_left = np.ones(len(sets), bool)
        self._sets = sets
        self._threshold = threshold
        self._index = None

    def similar_to(self, set_id: int) -> np.ndarray:
        """Mark a set as visited and return the IDs of similar unvisited sets."""
        self.is_left[set_id] = False
        unvisited_ids = np.flatnonzero(self.is_left)
        if not len(unvisited_ids):
            return unvisited_ids
        if self._index is None or 2 * len(unvisited_ids) < len(self._index.members):
            self._index = JaccardIndex(self._sets, unvisited_ids)
        return self._index.similar(self._sets[set_id], self._threshold, self.is_left)


def all_links(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set ID with the IDs of the later sets that are similar to it."""
    unvisited = _UnvisitedSets(sets, threshold)
    return ((set_id, unvisited.similar_to(set_id)) for set_id in range(len(sets)))


def linked_groups(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the lowest set ID of each connected component with the component's other IDs.

    Visited sets are excluded from later searches, so a single search finds a whole cluster of near-duplicates.
    """
    unvisited = _UnvisitedSets(sets, threshold)
    for root_id in range(len(sets)):
        if unvisited.is_left[root_id]:
            component = [root_id]
            for set_id in component:
                neighbours = unvisited.similar_to(set_id)
                unvisited.is_left[neighbours] = False
                component += neighbours.tolist()
            yield root_id, np.array(component[1:], np.int64)
