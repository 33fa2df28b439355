"""Geometric helpers for the vector range join: pivot selection, cell pruning and the per-tile join."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rosterpost.llm.arrays import from_list_array, owners, reduce_rows

# Maximum number of entries in any matrix that a task holds in memory.
BLOCK_ENTRIES = 1 << 20
# Floating-point tolerance, so that rounding errors can widen a search but never narrow it.
_TOLERANCE = 1e-6


def block_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix into blocks of at most ``BLOCK_ENTRIES`` entries (minimum one row)."""
    step = max(1, BLOCK_ENTRIES // n_columns)
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def _scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat doubles and offsets, scaling each vector exactly by a power of two so squaring cannot overflow."""
    values, offsets = from_list_array(vectors)
    _, exponents = np.frexp(reduce_rows(np.maximum, np.abs(values), offsets))
    return (
        np.ldexp(values.astype(float), -np.repeat(exponents, np.diff(offsets))),
        offsets,
    )


def to_unit_vectors(vectors: pa.Array, dimension: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad to ``dimension``; resizing never increases distances."""
    values, offsets = _scale_vectors(vectors)
    row = owners(offsets)
    column = np.arange(len(values)) - offsets[row]
    values /= np.sqrt(reduce_rows(np.add, values * values, offsets))[row]
    in_bounds = column < dimension
    result = np.zeros((len(vectors), dimension))
    result[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return result


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between the points in ``left`` and ``right``."""
    squared_dists = (
        (left * left).sum(1)[:, None] + (right * right).sum(1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to ``n_pivots`` distinct points by farthest-first traversal."""
    pivot_indices = []
    min_dists = np.full(len(sample), np.inf)
    while len(pivot_indices) < n_pivots and min_dists.max() > _TOLERANCE:
        pivot_indices.append(min_dists.argmax())
        min_dists = np.minimum(
            min_dists, pairwise_distances(sample, sample[pivot_indices[-1:]])[:, 0]
        )
    return sample[pivot_indices]


def reachable_cells(
    block: np.ndarray, pivots: np.ndarray, radii: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a point-by-cell mask of the cells that may contain a match.

    By the triangle inequality, another cell can contain a match within ``max_dist`` only if the point is within
    that distance of both the cell's bounding ball and the hyperplane halfway between the two pivots.
    """
    max_dist = np.sqrt(2 - 2 * threshold) + _TOLERANCE
    pivot_dists = pairwise_distances(block, pivots)
    home_cells = pivot_dists.argmin(1)
    home_dists = pivot_dists.min(1, keepdims=True)
    near_plane = (
        pivot_dists**2 - home_dists**2
        <= 2 * max_dist * pairwise_distances(pivots[home_cells], pivots) + _TOLERANCE
    )
    return home_cells, near_plane & (pivot_dists <= radii + max_dist)


class Vectors(NamedTuple):
    """Distinct vectors of equal length; ``copies`` is the number of input rows that each represents."""

    keys: np.ndarray
    copies: np.ndarray
    values: np.ndarray
    units: np.ndarray


def read_vectors(batch: pa.RecordBatch) -> Vectors:
    """Build :class:`Vectors` from a batch's ``key``, ``copies`` and ``vector`` columns."""
    values = _scale_vectors(batch["vector"])[0].reshape(len(batch), -1)
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    return Vectors(
        np.asarray(batch["key"]), np.asarray(batch["copies"]), values, unit_vectors
    )


class Tile:
    """Joins a bounded set of build-side vectors with itself and with any number of probe-side vectors.

    Links are counted and merged locally instead of being emitted. Each linked vector yields its ``key``,
    ``n_links`` and one ``partner``; these edges produce the same connected components as the full set of links.
    """

    def __init__(self, build_vectors: Vectors, threshold: float):
        self._residents = build_vectors
        self._threshold = threshold
        self._n_links = np.zeros(len(build_vectors.keys), np.int64)
        self._roots = np.arange(len(build_vectors.keys))

    def meet(self, probe_vectors: Vectors) -> Iterator[pa.RecordBatch]:
        """Join the probe vectors against the build side and yield their results."""
        for rows, linked in self._links(probe_vectors):
            self._merge(linked)
            partners = self._residents.keys[linked.argmax(1)]
            yield self._results(
                probe_vectors.keys[rows], linked @ self._residents.copies, partners
            )

    def close(self) -> pa.RecordBatch:
        """Self-join the build side and return its results. Call after the last probe batch."""
        for rows, linked in self._links(self._residents):
            linked[np.arange(len(rows)), rows] = True
            self._merge(linked)
        keys = self._residents.keys
        linked = self._n_links > 0
        return self._results(
            keys[linked], self._n_links[linked], keys[self._roots[linked]]
        )

    @staticmethod
    def _results(
        keys: np.ndarray, n_links: np.ndarray, partners: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch({"key": keys, "n_links": n_links, "partner": partners})

    def _merge(self, link_masks: np.ndarray) -> None:
        """Merge the components of the build-side vectors selected by each mask."""
        for mask in link_masks:
            roots = self._roots[mask]
            if roots.min() < roots.max():
                self._roots[np.isin(self._roots, roots)] = roots.min()

    def _links(self, probe_vectors: Vectors) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Update the build-side link counts and yield the indices and link masks of matching probe vectors."""
        build_vectors = self._residents
        for block in block_slices(len(probe_vectors.keys), len(build_vectors.keys)):
            cosines = probe_vectors.units[block] @ build_vectors.units.T
            candidates = np.flatnonzero(cosines.max(1) >= self._threshold - _TOLERANCE)
            rows = candidates + block.start
            cosines = cosines[candidates]
            # Recompute borderline cosines directly so results don't depend on the matrix product's summation order.
            for row, column in np.argwhere(np.abs(cosines - self._threshold) < 1e-12):
                a = probe_vectors.values[rows[row]]
                b = build_vectors.values[column]
                cosines[row, column] = (a * b).sum() / np.sqrt(
                    (a * a).sum() * (b * b).sum()
                )
            linked = (cosines >= self._threshold) & (
                probe_vectors.keys[rows, None] != build_vectors.keys
            )
            rows = rows[linked.any(1)]
            linked = linked[linked.any(1)]
            self._n_links += probe_vectors.copies[rows] @ linked
            if len(rows):
                yield rows, linked
