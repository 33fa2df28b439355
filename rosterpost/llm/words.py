"""Vectorized word splitting and 64-bit hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rosterpost.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    find_runs,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return (values ^ (values >> 31)).view(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between ``low`` and ``high``, inclusive."""
    return (data >= ord(low)) & (data <= ord(high))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the whitespace bytes: U+0020 and U+0009 to U+000D."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII letters and digits, plus non-ASCII characters other than common punctuation.

    The excluded ranges are U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F: spaces, quotes and dashes.
    """
    mask = between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    two_byte_idx = np.flatnonzero(data == 0xC2)
    three_byte_idx = np.flatnonzero(((data[:-1] | 1) == 0xE3) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [
                two_byte_idx,
                two_byte_idx + 1,
                three_byte_idx,
                three_byte_idx + 1,
                three_byte_idx + 2,
            ]
        )
    ] = False
    return mask


class Words(NamedTuple):
    """Byte spans of the words in a batch. ``bounds`` delimits texts by word index, ``byte_bounds`` by byte offset."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def _words_from_mask(
    data: np.ndarray, byte_bounds: np.ndarray, mask: np.ndarray
) -> Words:
    starts, ends = find_runs(mask, byte_bounds)
    return Words(data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds))


def spaced_words(texts: pa.Array) -> Words:
    """Split texts into words on whitespace."""
    data, byte_bounds = text_bytes(texts)
    return _words_from_mask(data, byte_bounds, ~is_space(data))


def bare_words(texts: pa.Array) -> Words:
    """Split texts into runs of alphanumeric characters."""
    data, byte_bounds = text_bytes(texts)
    return _words_from_mask(data, byte_bounds, is_alphanumeric(data))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(u64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths
    )

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
    span_ids = np.repeat(long_spans, n_tail_blocks)
    blocks = (
        u64_windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += reduce_rows(
        np.add,
        mix64(mix64(blocks) + offsets),
        lengths_to_offsets(n_tail_blocks),
        np.int64,
    )
    return mix64(hashes)


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return hash_spans(words.data, words.starts, words.ends)


class RollingHash:
    """Karp-Rabin rolling hash that hashes any window of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values.view(np.uint64) * powers)]
        )
        self._inverses = np.cumprod(
            np.full(len(values) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a position-independent hash of each window."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )


def ngram_starts(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each word n-gram within a text, and the offsets that group the n-grams by text."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    return concat_ranges(bounds[:-1], counts), lengths_to_offsets(counts)


def sorted_sets(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their row offsets, and the count of each value."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    run_starts = np.flatnonzero(is_first)
    return (
        values[run_starts[:-1]],
        np.searchsorted(run_starts, bounds),
        np.diff(run_starts),
    )
