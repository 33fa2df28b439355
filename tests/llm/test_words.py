"""Tests for word tokenization and hashing, using plain string operations as the reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterpost.llm.arrays import balanced_chunk_ranges
from rosterpost.llm.words import bare_words, hash_words, spaced_words

TEXTS = st.lists(
    st.text("ab \t\n\0é中𐐨.\u00a0\u2014", max_size=40)
    | st.text("ab", min_size=7, max_size=18),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_regex_and_map_one_to_one_to_hashes(texts):
    for tokenize, pattern in ((spaced_words, r"[^ \t-\r]+"), (bare_words, r"\w+")):
        expected = [re.findall(pattern, text) for text in texts]
        words = tokenize(pa.array(["sliced off", *texts])[1:])
        assert np.diff(words.bounds).tolist() == list(map(len, expected))
        expected_words = [word for text_words in expected for word in text_words]
        assert [
            bytes(words.data[start:end]).decode()
            for start, end in zip(words.starts, words.ends)
        ] == expected_words
        hashes = hash_words(words).tolist()
        assert (
            len(set(expected_words))
            == len(set(hashes))
            == len(set(zip(expected_words, hashes)))
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 300), min_size=1), st.integers(1, 200))
def test_chunks_cover_each_item_once_and_exceed_target_by_at_most_one_item(
    sizes, target
):
    chunk_ranges = balanced_chunk_ranges(np.array(sizes), target)
    assert [
        index for start, end in chunk_ranges for index in range(start, end)
    ] == list(range(len(sizes)))
    assert all(sum(sizes[start : end - 1]) <= target for start, end in chunk_ranges)
