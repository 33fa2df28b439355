"""Tokenization, word features and character offsets for the toxicity models."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterpost.llm.arrays import find_runs, to_list_array
from rosterpost.llm.words import Words, bare_words, hash_spans, hash_words

# Byte prefixes approximate a word's stem, so that unseen inflections are recognized.
STEM_BYTES = range(4, 12)
NO_FEATURE = 0


class Tokens(NamedTuple):
    """Dictionary-encoded lowercase words. ``kinds`` maps identical words to the same row of ``features``."""

    words: Words
    kinds: np.ndarray
    features: np.ndarray

    def follows(self) -> np.ndarray:
        """Return a mask of the words that have a preceding word in the same text."""
        has_prev = np.ones(len(self.kinds) + 1, bool)
        has_prev[self.words.bounds] = False
        return has_prev[:-1]

    def numbered(self, vocabulary: np.ndarray) -> np.ndarray:
        """Map ``features`` to indices into ``vocabulary``, using -1 for out-of-vocabulary features."""
        indices = pc.index_in(
            pa.array(self.features.ravel()), pa.array(vocabulary, pa.int64())
        )
        return np.asarray(indices.fill_null(-1)).reshape(self.features.shape)

    def characters(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the concatenated texts to character offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.words.data & 0xC0 == 0x80), byte_offsets
        )


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words. Features are hashes of the full word and of each stem shorter than it."""
    words = bare_words(pc.utf8_lower(texts))
    encoded = pa.array(hash_words(words)).dictionary_encode()
    word_ids = np.asarray(encoded.indices)
    unique_indices = np.zeros(len(encoded.dictionary), np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))
    starts = words.starts[unique_indices]
    ends = words.ends[unique_indices]

    features = np.full((len(unique_indices), 1 + len(STEM_BYTES)), NO_FEATURE, np.int64)
    # Invert the hash bits so that a full word does not collide with a stem of the same spelling.
    features[:, 0] = ~np.asarray(encoded.dictionary)
    for column, length in enumerate(STEM_BYTES, start=1):
        longer_words = np.flatnonzero(ends - starts > length)
        features[longer_words, column] = hash_spans(
            words.data, starts[longer_words], starts[longer_words] + length
        )
    return Tokens(words, word_ids, features)


def mask_to_spans(tokens: Tokens, mask: np.ndarray) -> pa.Array:
    """Return, per text, the ``start`` and ``end`` character offsets of each run of words selected by ``mask``."""
    words = tokens.words
    run_starts, run_ends = find_runs(mask, words.bounds)
    bounds = np.searchsorted(run_starts, words.bounds)
    byte_offsets = [
        np.repeat(words.byte_bounds[:-1], np.diff(bounds)),
        words.starts[run_starts],
        words.ends[run_ends - 1],
    ]
    text_starts, starts, ends = tokens.characters(np.array(byte_offsets))
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        ),
        bounds,
    )


def spans_to_mask(tokens: Tokens, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words that overlap a span. Spans are clipped to their text, and null spans are ignored."""
    words = tokens.words
    text_ids = np.repeat(
        np.arange(len(spans)), np.asarray(pc.list_value_length(spans).fill_null(0))
    )
    bounds = tokens.characters(words.byte_bounds)
    starts, ends = (
        pc.struct_field(pc.list_flatten(spans), name) for name in ("start", "end")
    )
    is_valid = np.asarray(pc.less(starts, ends).fill_null(False))
    starts, ends = (
        bounds[text_ids]
        + np.clip(np.asarray(pos.fill_null(0)), 0, np.diff(bounds)[text_ids])
        for pos in (starts, ends)
    )

    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(
        coverage_deltas,
        np.searchsorted(tokens.characters(words.ends), starts[is_valid], "right"),
        1,
    )
    np.add.at(
        coverage_deltas,
        np.searchsorted(tokens.characters(words.starts), ends[is_valid]),
        -1,
    )
    return np.cumsum(coverage_deltas)[:-1] > 0
