"""Ragged arrays stored as flat NumPy values plus offsets, with conversion to and from Arrow.

``offsets`` always has ``n_rows + 1`` entries; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
# Spark strings can hold arbitrary bytes, so convert invalid UTF-8 to replacement characters for Arrow.
VALID_TEXT = "make_valid_utf8(string(text))"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type = float
) -> np.ndarray:
    """Reduce each row's values with ``ufunc``, returning 0 for empty rows."""
    result = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    result[non_empty] = ufunc.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return result


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0)
    return np.asarray(pc.list_flatten(list_array)), lengths_to_offsets(
        np.asarray(lengths)
    )


def balanced_chunk_ranges(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split items into contiguous ranges of similar total size, exceeding ``target_size`` by at most one item."""
    offsets = lengths_to_offsets(sizes)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // target_size) + 1)[1:-1]
    return list(
        pairwise(
            sorted({0, *np.searchsorted(offsets, split_points).tolist(), len(sizes)})
        )
    )


def text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, texts)`` chunks of similar byte size, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    for start, end in balanced_chunk_ranges(
        np.asarray(pc.binary_length(texts)) + 1, chunk_bytes
    ):
        yield slice(start, end), texts[start:end]


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in chunks to limit each task's memory use."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in text_chunks(texts)])

    # Mark as nondeterministic so that Spark does not re-evaluate the UDF for a filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        F.expr(VALID_TEXT)
    )
