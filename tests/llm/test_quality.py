"""Tests for the Bradley-Terry ranker and quantile threshold filtering. Low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from rosterpost.llm import quality
from rosterpost.llm.labels import majority_vote_labels
from rosterpost.llm.logistic import fit_logistic, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    drop_conflicting_columns,
)
from tests.support import bag

LABELS_SCHEMA = "doc_id bigint, label int"
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: text[:9] * 40,
)


def test_fit_logistic_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ weights)
    assert fit_logistic(
        np.where(first_wins[:, None], differences, -differences), 1e-6
    ) == pytest.approx(weights, abs=0.06)


def test_majority_vote_ignores_ties_and_invalid_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 1),
        (2, 0),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 0),
    ]
    assert bag(majority_vote_labels(table(spark, labels, LABELS_SCHEMA))) == bag(
        [(1, 1), (5, 0)]
    )


def test_drops_unlabelled_low_quality_documents_and_keeps_prose(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(400)]
    rows = [
        (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text))
        for n, text in enumerate(texts)
    ]
    rows += [
        (None, generate_text(rng, 3000)),
        rows[1],
        (400, f"{texts[1]} {'BUY!! ' * 50_000}"),
    ]
    documents = with_conflicting_columns(table(spark, rows))
    labels = table(
        spark, [(n, int(n % 4 > 0)) for n in range(100)] + [(999, 0)], LABELS_SCHEMA
    )
    weights = quality.fit_ranker(documents, quality.preferences_from_labels(labels))
    quantiles = quality.strength_quantiles(
        quality.rate_documents(documents, weights), labels
    )
    filtered_df = quality.drop_low_quality(
        documents, weights, quantiles.at(quantiles.best_share())
    )
    assert bag(drop_conflicting_columns(filtered_df)) == bag(
        row for row in rows if row[0] is None or row[0] % 4
    )


def test_threshold_rejects_target_fraction_without_splitting_ties(spark):
    rated_df = table(
        spark,
        enumerate([*map(float, range(-50, 0)), *[3.0] * 40, *[1e9] * 10]),
        "doc_id bigint, strength double",
    )
    quantiles = quality.strength_quantiles(rated_df)
    for fraction, n_rejected in {
        0: 0,
        0.25: 25,
        0.7: 50,
        0.9: 90,
        quantiles.best_share(): 0,
    }.items():
        assert (
            quality.score_documents(rated_df, quantiles.at(fraction))
            .filter("predicted = 0")
            .count()
            == n_rejected
        )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)], [(0, 0), (3, 1), (7, 0)]])
def test_scores_edge_case_texts_with_few_or_no_labels(spark, labels):
    documents = table(spark, enumerate(EDGE_CASE_TEXTS))
    is_learnable = len(labels) > 1
    labels = table(spark, labels, LABELS_SCHEMA)
    rated_df = quality.rate_documents(
        documents,
        quality.fit_ranker(documents, quality.preferences_from_labels(labels)),
    )
    quantiles = quality.strength_quantiles(rated_df, labels)
    rows = sorted(
        quality.score_documents(
            rated_df, quantiles.at(quantiles.best_share())
        ).collect()
    )
    assert (
        len(rows) == len(EDGE_CASE_TEXTS)
        and all(0 <= row.score <= 1 for row in rows)
        and rows[0].score == rows[1].score
    )
    assert [rows[n].predicted for n in (0, 3, 7)] == (
        [0, 1, 0] if is_learnable else [1, 1, 1]
    )
