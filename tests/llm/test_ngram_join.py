"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterpost.llm import ngram_join
from rosterpost.llm.divide_skip import all_links, linked_groups, merge_skip
from rosterpost.llm.ngram_join import (
    JaccardConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    generate_words,
    min_non_null,
    generate_text,
    table,
    with_conflicting_columns,
    drop_conflicting_columns,
)
from tests.support import bag

SMALL_SETS = st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=14)


def shingles(text: str | None, n_words: int) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))}
        if words
        else set()
    )


def similar(sets: list[set], threshold: Fraction) -> set[tuple[int, int]]:
    pairs = itertools.combinations(enumerate(sets), 2)
    return {
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate variants above and below the threshold, shared passages, a transitive chain and edge-case rows."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB ", "a b c", "É", "é"]
    passage = generate_text(rng, 60)
    for length in (6, 12, 30, 60, 200):
        variants = [generate_words(rng, length)]
        for _ in range(45):
            variant = list(rng.choice(variants))
            position = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
            variant[position : position + rng.randrange(2)] = generate_words(
                rng, rng.randrange(4)
            )
            variants.append(variant)
        texts += map(" ".join, variants)
    texts += [f"{generate_text(rng, n % 12)} {passage}" for n in range(40)]
    chain_words = generate_words(rng, 200)
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 5)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, passage),
        (None, passage),
        (None, "alone"),
        (None, None),
    ]


@settings(deadline=None, database=None)
@given(SMALL_SETS, st.integers(1, 5))
def test_merge_skip_returns_values_meeting_min_count(posting_lists, min_count):
    bounds = itertools.pairwise(
        itertools.accumulate(map(len, posting_lists), initial=0)
    )
    entries = [value for values in posting_lists for value in sorted(values)]
    assert merge_skip(entries, bounds, min_count) == {
        v: n for v, n in Counter(entries).items() if n >= min_count
    }


@settings(deadline=None, database=None)
@given(
    SMALL_SETS,
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
    st.sampled_from([1, 40]),
)
def test_block_search_matches_brute_force(sets, threshold, width):
    arrays = [
        np.array(
            [value * width + step for value in sorted(values) for step in range(width)]
        )
        for values in sets
    ]
    expected = similar(sets, threshold)
    assert {
        (i, j) for i, matches in all_links(arrays, threshold) for j in matches
    } == expected
    actual = [
        frozenset([first, *rest]) for first, rest in linked_groups(arrays, threshold)
    ]
    assert Counter(actual) == Counter(
        set(map(frozenset, connected_components(range(len(sets)), expected).values()))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 29), max_size=5), min_size=1, max_size=20),
    st.integers(14, 20),
)
def test_links_between_near_duplicate_sets_match_brute_force(
    edits, threshold_numerator
):
    sets = [set(range(24)) ^ edit for edit in edits]
    threshold = Fraction(threshold_numerator, 20)
    actual = all_links([np.array(sorted(values)) for values in sets], threshold)
    assert {(i, j) for i, matches in actual for j in matches} == similar(
        sets, threshold
    )


@pytest.mark.parametrize(
    "rule",
    [
        JaccardConfig(4, 0.85),
        JaccardConfig(5, 0.8, slice_shingles=1500),
        JaccardConfig(1, 0.5, slice_shingles=900),
    ],
)
def test_similar_groups_match_brute_force(spark, rows, rule):
    sets = [shingles(text, rule.n_words) for _, text in rows]
    components = connected_components(range(len(rows)), similar(sets, rule.threshold))
    expected = [
        (row[0], len(sets[i]), min_non_null(rows[j][0] for j in components[i]))
        for i, row in enumerate(rows)
    ]
    assert bag(
        find_similar_groups(
            with_conflicting_columns(table(spark, rows), "component_id"), rule
        )
    ) == bag(expected)


def test_finds_all_similar_pairs_across_slices(spark, rows):
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(rows)]
    config = JaccardConfig(slice_shingles=400)
    links = similar(
        [shingles(text, config.n_words) for _, text in rows], config.threshold
    )
    canonical_ids = {
        text: doc_id for doc_id, text in reversed(rows) if shingles(text, 1)
    }
    n_links = Counter(itertools.chain(*links))
    pairs, members = find_similar_pairs(table(spark, rows), config)
    assert bag(pairs) == bag(
        pair for pair in links if set(pair) <= set(canonical_ids.values())
    )
    assert bag(members) == bag(
        (doc_id, canonical_ids.get(text, doc_id), n_links[doc_id])
        for doc_id, text in rows
    )


def test_jaccard_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{name}{n}" for n in range(size + 3))
        for name, size in [("a", 20), ("a", 17), ("b", 40), ("b", 33)]
    ]
    actual = find_similar_groups(table(spark, enumerate(texts)), JaccardConfig(4, 0.85))
    assert bag(actual) == bag([(0, 20, 0), (1, 17, 0), (2, 40, 2), (3, 33, 3)])


def test_large_near_duplicate_cluster_is_sliced_and_searched_once(spark, monkeypatch):
    searched_rows = []
    original_search = ngram_join._search
    monkeypatch.setattr(
        ngram_join,
        "_search",
        lambda tasks, *args: searched_rows.extend(tasks.collect())
        or original_search(tasks, *args),
    )
    text = generate_text(random.Random(2), 60)
    actual = find_similar_groups(
        table(spark, ((n, f"{text} {n}") for n in range(2000))),
        JaccardConfig(slice_shingles=125_000),
    )
    assert {row.component_id for row in actual.collect()} == {0}
    assert (
        len(searched_rows) < 2000
        and max(Counter(row.slice for row in searched_rows).values()) < 150
    )


def test_variants_without_original_match_brute_force_with_no_duplicate_tasks(
    spark, monkeypatch
):
    search_calls = []
    original_search = ngram_join._search
    monkeypatch.setattr(
        ngram_join,
        "_search",
        lambda tasks, *args: search_calls.append(tasks.collect())
        or original_search(tasks, *args),
    )
    # Two variants meet the threshold only if they were edited at the same position.
    words = [f"w{position}" for position in range(60)]
    texts = [
        " ".join([*words[: 4 + n % 50], f"edit{n}", *words[5 + n % 50 :]])
        for n in range(600)
    ]
    actual = find_similar_groups(
        table(spark, enumerate(texts)), JaccardConfig(4, 0.85, slice_shingles=6000)
    )
    assert bag(actual) == bag((n, 57, n % 50) for n in range(600))

    tasks = defaultdict(set)
    for row in search_calls[1]:
        tasks[row.block, row.slice, row.lane].add((row.block, row.key))
    assert (
        len(set(map(frozenset, tasks.values()))) == len(tasks)
        and max(map(len, tasks.values())) < 300
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(3), 50)
    expected = [
        (2, text),
        (4, None),
        (5, None),
        (6, ""),
        (None, "alone"),
        (7, "one id"),
        (7, "two texts"),
    ]
    rows = [
        *expected,
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (None, "alone"),
        (4, None),
    ]
    assert bag(
        drop_conflicting_columns(
            drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
        )
    ) == bag(expected)
