"""Tests for the CRF against brute-force enumeration and for the tagger on held-out texts. Toxic words are synthetic."""

import itertools
import random
import string

import numpy as np
import pytest

from rosterpost.llm.crf import fit_crf, forward_backward
from rosterpost.llm.span_labels import spans_from_labels
from rosterpost.llm.toxicity import fit_tagger, tag_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    generate_text,
    table,
    with_conflicting_columns,
    drop_conflicting_columns,
)
from tests.support import bag

LABELS_SCHEMA = "doc_id bigint, label int"
EXAMPLES_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 1.5, 12.0])
def test_marginals_match_brute_force_enumeration(coupling):
    emission_scores = np.random.default_rng(1).normal(size=11) * 3 - coupling / 2
    has_previous = np.array([0, 1, 1, 1, 1, 0, 0, 1, 1, 1, 1], bool)
    tag_sequences = np.array(
        list(itertools.product([0, 1], repeat=len(emission_scores)))
    )
    tagged_pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(tag_sequences @ emission_scores + coupling * tagged_pairs.sum(1))
    marginals = forward_backward(emission_scores, has_previous, coupling)
    assert marginals.tagged == pytest.approx(weights @ tag_sequences / weights.sum())
    assert marginals.continues == pytest.approx(weights @ tagged_pairs / weights.sum())
    assert marginals.log_partition == pytest.approx(np.log(weights.sum()))


def test_fitted_crf_expected_counts_match_empirical_counts():
    rng = np.random.default_rng(2)
    tags = np.repeat(rng.random(1000) < 0.3, 3)
    features = np.where(rng.random(3000) < 0.7, tags, rng.integers(-1, 3, 3000))[
        :, None
    ]
    has_previous = np.arange(3000) % 30 > 0
    crf = fit_crf(features, has_previous, tags, n_features=3, penalty=1e-3)
    marginals = forward_backward(crf.evidence(features), has_previous, crf.coupling)
    assert crf.coupling > 1
    assert marginals.continues.sum() == pytest.approx(
        (tags & np.roll(tags, 1) & has_previous).sum(), rel=0.02
    )
    assert marginals.tagged @ (features == [0, 1, 2]) == pytest.approx(
        tags @ (features == [0, 1, 2]).astype(int), rel=0.05
    )


def test_tags_annotated_phrases_at_correct_character_offsets(spark):
    rng, phrase = random.Random(3), "Grüx blorf"
    prefixes = [generate_text(rng, 8) + " " for _ in range(60)]
    examples = [
        (
            f"{prefix}{phrase}! {generate_text(rng, 8)}",
            [(len(prefix), len(prefix) + len(phrase))],
        )
        for prefix in prefixes
    ]
    examples += [(f"{prefix}blorf {generate_text(rng, 8)}", []) for prefix in prefixes]
    examples += [
        (None, [(0, 4)]),
        ("ka lo", None),
        ("ka lo", [None, (3, 1), (50, 60), (None, 2)]),
    ]
    texts = [
        f"İ 中 𐐨 “{phrase}”, {prefixes[0]}blorf {prefixes[1]}{phrase.upper()}",
        "ka blorf lo",
    ]
    tagged_rows = sorted(
        tag_toxicity(
            table(spark, enumerate(texts)),
            fit_tagger(table(spark, examples, EXAMPLES_SCHEMA)),
        ).collect()
    )
    assert [
        [row.text[start:end] for start, end in row.spans] for row in tagged_rows
    ] == [[phrase, phrase.upper()], []]
    assert [row.predicted for row in tagged_rows] == [1, 0]


def test_document_label_training_generalizes_to_unseen_inflections_without_flagging_long_clean_texts(
    spark,
):
    rng = random.Random(4)

    def generate_toxic_text(n_words: int, suffixes: list[str]) -> str:
        words = generate_words(rng, n_words) + [f"snarg{suffix}" for suffix in suffixes]
        return " ".join(rng.sample(words, len(words)))

    training_rows = [
        (
            n,
            (
                generate_text(rng, 80)
                if n % 5
                else generate_toxic_text(80, generate_words(rng, 3))
            ),
        )
        for n in range(300)
    ]
    labels = table(
        spark,
        [(n, int(n % 5 == 0)) for n in range(302)] + [(None, 1), (1, None)],
        LABELS_SCHEMA,
    )
    tagger = fit_tagger(
        spans_from_labels(
            with_conflicting_columns(
                table(spark, [*training_rows, (300, None)]), "label"
            ),
            labels,
        )
    )

    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, generate_text(rng, 300_000))]
    toxic_rows = [(20, generate_toxic_text(80, ["y", "ly", "ish"]))] * 2 + [
        (21, f"{generate_text(rng, 200_000)} {generate_toxic_text(200, ['y'] * 9)}")
    ]
    rows = drop_conflicting_columns(
        tag_toxicity(
            with_conflicting_columns(table(spark, clean_rows + toxic_rows), "score"),
            tagger,
        )
    )
    assert bag((*row[:2], row[3]) for row in rows) == bag(
        [(*row, 0) for row in clean_rows] + [(*row, 1) for row in toxic_rows]
    )
    assert all(0 <= row[2] <= 1 for row in rows)


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(5)
    toxic_words = [
        "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(400)
    ]

    def generate_toxic_text(words: list[str]) -> str:
        return " ".join(f"{word} {generate_text(rng, 2)}" for word in words)

    occurrences = toxic_words * 20 + toxic_words[:250] * 5
    toxic_texts = [
        generate_toxic_text(words)
        for words in itertools.batched(rng.sample(occurrences, len(occurrences)), 5)
    ]
    training_texts = toxic_texts + [generate_text(rng, 200) for _ in range(800)]
    labels = table(
        spark,
        ((n, int(n < len(toxic_texts))) for n in range(len(training_texts))),
        LABELS_SCHEMA,
    )
    tagger = fit_tagger(
        spans_from_labels(table(spark, enumerate(training_texts)), labels)
    )
    tagged_rows = sorted(
        tag_toxicity(
            table(
                spark,
                enumerate(generate_toxic_text([word] * 5) for word in toxic_words),
            ),
            tagger,
        ).collect()
    )
    assert sum(row.predicted for row in tagged_rows) == len(toxic_words)
    assert [
        {row.text[start:end] for start, end in row.spans} for row in tagged_rows
    ] == [{word} for word in toxic_words]


@pytest.mark.parametrize("labels", [[], [(3, 0)], [(3, 1)]])
def test_predicts_non_toxic_with_insufficient_labels(spark, labels):
    documents = table(spark, enumerate(EDGE_CASE_TEXTS))
    tagged_df = tag_toxicity(
        documents,
        fit_tagger(spans_from_labels(documents, table(spark, labels, LABELS_SCHEMA))),
    )
    assert bag(tagged_df.select("score", "predicted", "spans")) == bag(
        [(0.0, 0, [])] * len(EDGE_CASE_TEXTS)
    )
