"""Test greedy string tiling against a reference implementation. The benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterpost.llm import decontamination
from rosterpost.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from rosterpost.llm.tiling import greedy_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    generate_text,
    table,
    with_conflicting_columns,
    drop_conflicting_columns,
)
from tests.support import bag

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(1, 3), max_size=30)


def reference_greedy_tiling(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                length = 0
                while (
                    i + length < len(item)
                    and t + length < len(text)
                    and item[i + length] == text[t + length]
                ):
                    length += 1
                longest_match = (
                    (i, t, length) if length > longest_match[2] else longest_match
                )
        i, t, length = longest_match
        if length < min_match:
            return sorted(tiles)
        item[i : i + length], text[t : t + length] = ["item tile"] * length, [
            "text tile"
        ] * length
        tiles.append(longest_match)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_running_karp_rabin_matches_reference_tiling(item, text, min_match):
    actual = greedy_tiles(np.array(item, np.int64), np.array(text, np.int64), min_match)
    assert sorted(actual) == reference_greedy_tiling(item, text, min_match)


@pytest.mark.parametrize(
    "filter_slots", [1, 1 << 21], ids=["overfilled filter", "roomy filter"]
)
def test_find_leaks_matches_brute_force_tiling(spark, monkeypatch, filter_slots):
    monkeypatch.setattr(decontamination, "MAX_FILTER_SLOTS", filter_slots)
    rng = random.Random(1)
    template = generate_words(rng, 8)
    items = [template + generate_words(rng, n) for n in range(2, 26, 2)] + [
        ["la"] * 12,
        generate_words(rng, 3),
    ]
    texts = []
    for _ in range(80):
        item, text = rng.choice(items), []
        for start in rng.choices(range(len(item)), k=3):
            text += item[start : start + rng.randint(3, 12)] + generate_words(
                rng, rng.randrange(6)
            )
        texts.append(text)
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = reference_greedy_tiling(item, text, 4)
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    actual = find_leaks(
        table(spark, enumerate(map(" ".join, texts))),
        table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    assert len(expected) > 40 and bag(
        actual.select("doc_id", "item_id", "coverage", "tiles")
    ) == bag(expected)


def test_detects_reordered_and_reformatted_passages_and_keeps_edge_case_rows(spark):
    rng = random.Random(2)
    parts = [generate_text(rng, 6) for _ in range(4)]
    item = " ".join(parts)
    benchmark = table(
        spark,
        [(7, item), (7, item), (8, item), (9, None), (10, ""), (None, "x")],
        ITEMS_SCHEMA,
    )
    contaminated = [
        (20, item),
        (20, item),
        (None, "“" + "”!\n".join(parts[::-1]).upper()),
        (21, f"{generate_text(rng, 200_000)} {item}"),
    ]
    clean = [*enumerate(EDGE_CASE_TEXTS), (22, f"{parts[0]} " * 9)]
    documents = with_conflicting_columns(table(spark, contaminated + clean))

    expected = [(row[0], True, 2, 7, 1.0) for row in contaminated] + [
        (row[0], False, 0, None, 0.0) for row in clean
    ]
    assert bag(flag_contamination(documents, benchmark)) == bag(expected)
    assert bag(
        drop_conflicting_columns(drop_contaminated(documents, benchmark))
    ) == bag(clean)
    assert drop_contaminated(documents, benchmark.limit(0)).count() == len(expected)


def test_items_in_scripts_without_spaces_are_matched_by_character(spark):
    items = [
        "小明有五个苹果，吃了两个，还剩几个？",
        "コーヒーを三杯飲むと、いくらになりますか。",
        "แมวสามตัวมีขากี่ขา",
        "𠮷田买了12本书",
    ]
    texts = [
        *(f"前文{item}后文" for item in items),
        "还剩几个?\n小明有五个 苹果, 吃了两个!",
        "小明有五本书，今天天气很好。",
    ]
    actual = find_leaks(
        table(spark, enumerate(texts)), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    verbatim = [
        (n, n, 1.0, [(0, 2, n_tokens)]) for n, n_tokens in enumerate([15, 19, 14, 7])
    ]
    reordered = (4, 0, 1.0, [(0, 4, 11), (11, 0, 4)])
    assert bag(actual.select("doc_id", "item_id", "coverage", "tiles")) == bag(
        [*verbatim, reordered]
    )
