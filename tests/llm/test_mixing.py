"""Test data mixing against a reference that sorts each source by its random sampling key."""

import itertools
import random
from collections import Counter

import pytest

from rosterpost.llm.mixing import (
    count_copies,
    measure_documents,
    plan_mix,
    apply_mix_plan,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    drop_conflicting_columns,
)
from tests.support import bag

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_thresholds_match_sort_based_sampling_and_smaller_mixes_are_subsets(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randrange(30), rng.choice(["hot"] * 8 + ["small", None]))
        for n in range(20_000)
    ]
    doc_sizes = measure_documents(table(spark, rows, DOCUMENTS_SCHEMA))
    budgets = [0.1, 0.5, 1.5]
    plan = plan_mix(
        doc_sizes,
        table(spark, [("hot", 5.0), ("small", 2.0), (None, 1.0)], WEIGHTS_SCHEMA),
        budgets,
        max_epochs=2,
    )
    mixes = []
    for budget in budgets:
        copy_counts = sorted(
            count_copies(doc_sizes, plan, budget).filter("size > 0").collect(),
            key=lambda row: row.draw,
        )
        for source in ("hot", "small", None):
            source_rows = [row for row in copy_counts if row.source == source]
            epochs, remainder = divmod(
                source_rows[0].target, source_rows[0].source_size
            )
            cumulative_sizes = itertools.accumulate(row.size for row in source_rows)
            assert [row.copies for row in source_rows] == [
                epochs + (n - row.size / 2 <= remainder)
                for row, n in zip(source_rows, cumulative_sizes)
            ]
        mixes.append(Counter({row.doc_id: row.copies for row in copy_counts}))
    assert mixes[0] < mixes[1] < mixes[2]


def test_excess_budget_is_redistributed_until_no_source_exceeds_max_epochs(spark):
    sizes = {"a": 10, "b": 40, "c": 150, "empty": 0, "unweighted": 50, "negative": 50}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    weights = [
        ("a", 5.0),
        ("b", 1.0),
        ("b", 1.0),
        ("c", 1.0),
        ("c", None),
        ("empty", 9.0),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    plan = plan_mix(
        measure_documents(table(spark, rows, DOCUMENTS_SCHEMA)),
        table(spark, weights, WEIGHTS_SCHEMA),
        [0.08, 1, 9],
        2,
    )
    targets = {(row.budget, row.source): row.target for row in plan.collect()}
    for budget, expected in {
        0.08: [15, 6, 3],
        1: [20, 80, 200],
        9: [20, 80, 300],
    }.items():
        assert [targets[budget, source] for source in sizes] == pytest.approx(
            [*expected, 0, 0, 0]
        )


def test_edge_case_rows_are_measured_and_upsampled_with_columns_preserved(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a\x0bb\u00a0c", "s")
    ] * 2
    documents = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    doc_sizes = measure_documents(documents, seed=7)
    assert bag(doc_sizes.select("size")) == bag(
        (len((text or "").encode().split()),) for _, text, _ in rows
    )
    plan = plan_mix(
        doc_sizes,
        table(spark, [(None, 1.0), ("s", 1.0)], WEIGHTS_SCHEMA),
        [0, 1.7, 2],
        max_epochs=2,
    )
    assert apply_mix_plan(documents, plan, 0, seed=7).count() == 0
    assert bag(
        drop_conflicting_columns(apply_mix_plan(documents, plan, 2, seed=7))
    ) == bag(rows * 2)
    expected_ids = (
        (row.doc_id,)
        for row in count_copies(doc_sizes, plan, 1.7).collect()
        for _ in range(row.copies)
    )
    assert bag(apply_mix_plan(documents, plan, 1.7, seed=7).select("doc_id")) == bag(
        expected_ids
    )
