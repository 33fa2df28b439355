"""Tag toxic spans with a linear-chain conditional random field (CRF) and score documents for toxicity.

The CRF is trained on texts with labeled toxic spans; :mod:`rosterpost.llm.span_labels` infers those
spans from document-level labels. Inference is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterpost.functions.sql import literal
from rosterpost.llm.arrays import (
    VALID_TEXT,
    from_list_array,
    apply_text_udf,
    reduce_rows,
    find_runs,
    text_chunks,
    to_list_array,
)
from rosterpost.llm.crf import LinearChainCRF, fit_crf, forward_backward
from rosterpost.llm.frames import bounded_sample, pack_columns, settle, unpack_columns
from rosterpost.llm.logistic import fit_logistic, sigmoid
from rosterpost.llm.word_features import (
    NO_FEATURE,
    STEM_BYTES,
    Tokens,
    mask_to_spans,
    tokenize,
    spans_to_mask,
)
from rosterpost.operators.grouping import aggregate

MAX_FEATURES = 100_000
MAX_SAMPLE = 50_000
PASSAGE_WORDS = 32
CONTEXT_WORDS = 2
CRF_L2_PENALTY = 0.1
POOLING_L2_PENALTY = 1e-4
LOW_PROBABILITY_THRESHOLD = 0.2


class Tagger(NamedTuple):
    """A CRF, its feature vocabulary, and the weights that pool its marginals into a document score."""

    features: np.ndarray
    chain: LinearChainCRF
    pooling: np.ndarray


def _predict_marginals(
    tokens: Tokens, features: np.ndarray, crf: LinearChainCRF
) -> np.ndarray:
    emissions = crf.evidence(tokens.numbered(features))[tokens.kinds]
    return forward_backward(emissions, tokens.follows(), crf.coupling).tagged


def _pool_marginals(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept, and the expected count (log1p) and fraction (sqrt) of toxic words."""
    expected = reduce_rows(
        np.add, marginals * (marginals >= LOW_PROBABILITY_THRESHOLD), bounds
    )
    return np.column_stack(
        [
            np.ones(len(expected)),
            np.log1p(expected),
            np.sqrt(expected / (np.diff(bounds) + 1)),
        ]
    )


def _tagged_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Tokens, np.ndarray]]:
    for batch in batches:
        for rows, texts in text_chunks(batch["text"]):
            tokens = tokenize(texts)
            yield tokens, spans_to_mask(tokens, batch["spans"][rows])


def _text_sample_keys(tokens: Tokens) -> np.ndarray:
    """Return a sampling key per text, so that identical rows from different texts are sampled independently."""
    return reduce_rows(
        np.add, tokens.features[tokens.kinds, 0], tokens.words.bounds, np.int64
    )


def _toxic_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens, tags in _tagged_chunks(batches):
        features = tokens.features[tokens.kinds[tags]]
        yield pa.record_batch({"feature": features[features != NO_FEATURE]})


def _extract_training_passages(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield passages around words with a known feature, tagged or not. The CRF cannot distinguish other words."""
    for tokens, tags in _tagged_chunks(batches):
        feature_ids = tokens.numbered(features)
        has_prev = tokens.follows()
        bounds = tokens.words.bounds
        in_passage = (feature_ids >= 0).any(1)[tokens.kinds]
        for _ in range(CONTEXT_WORDS):
            in_passage = (
                in_passage
                | (np.roll(in_passage, 1) & has_prev)
                | np.roll(in_passage & has_prev, -1)
            )
        positions = np.arange(len(tags)) - np.repeat(bounds[:-1], np.diff(bounds))
        starts, _ = find_runs(
            in_passage, np.flatnonzero(positions % PASSAGE_WORDS == 0)
        )
        word_indices = np.flatnonzero(in_passage)
        offsets = np.append(np.searchsorted(word_indices, starts), len(word_indices))
        yield pa.record_batch(
            {
                "features": to_list_array(
                    feature_ids[tokens.kinds[word_indices]].ravel(),
                    offsets * feature_ids.shape[1],
                ),
                "tags": to_list_array(pa.array(tags[word_indices]), offsets),
                "lot": (
                    np.repeat(_text_sample_keys(tokens), np.diff(bounds)) + positions
                )[starts],
            }
        )


def _fit_passage_crf(
    examples: DataFrame, features: np.ndarray, max_passages: int
) -> LinearChainCRF:
    passages = examples.mapInArrow(
        partial(_extract_training_passages, features=features),
        "features array<int>, tags array<boolean>, lot bigint",
    )
    sample = bounded_sample(passages, max_passages).toArrow()
    tags, bounds = from_list_array(sample["tags"])
    has_prev = np.isin(np.arange(len(tags)), bounds, invert=True)
    feature_ids = from_list_array(sample["features"])[0].reshape(
        -1, 1 + len(STEM_BYTES)
    )
    return fit_crf(feature_ids, has_prev, tags, len(features), CRF_L2_PENALTY)


def _fit_pooling(
    examples: DataFrame, features: np.ndarray, crf: LinearChainCRF, max_texts: int
) -> np.ndarray:
    """Fit logistic regression weights on the pooled marginals to predict whether a text has a tagged word."""

    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, tags in _tagged_chunks(batches):
            bounds = tokens.words.bounds
            labels = np.where(reduce_rows(np.logical_or, tags, bounds, bool), 1, -1)
            signed_rows = (
                _pool_marginals(_predict_marginals(tokens, features, crf), bounds)
                * labels[:, None]
            )
            yield pa.record_batch(
                {"row": signed_rows.tolist(), "lot": _text_sample_keys(tokens)}
            )

    sample = bounded_sample(
        examples.mapInArrow(pool_batches, "row array<double>, lot bigint"), max_texts
    ).toArrow()
    signed_rows = from_list_array(sample["row"])[0].reshape(len(sample), -1)
    # Add synthetic negatives so texts with no toxicity signal score as clean, even if the training data has none.
    synthetic_negatives = np.tile([-1, 0, 0], (len(signed_rows) // 10 + 1, 1))
    return fit_logistic(
        np.concatenate([signed_rows, synthetic_negatives]), POOLING_L2_PENALTY
    )


def fit_tagger(
    examples: DataFrame, max_sample: int = MAX_SAMPLE, max_features: int = MAX_FEATURES
) -> Tagger:
    """Train a tagger on rows of ``text`` and toxic ``spans`` (structs of ``start`` and ``end`` character offsets).

    The CRF uses the ``max_features`` most frequent features of toxic words. It is fitted on at most
    ``max_sample`` passages of up to ``PASSAGE_WORDS`` words, and the pooling weights on at most
    ``max_sample`` texts. Null texts and null or empty spans tag no words. If the training data has
    no toxic words, every text scores 0.
    """
    spans_expr = "transform(spans, span -> struct(bigint(span.start) AS start, bigint(span.`end`) AS `end`)) AS spans"
    examples = settle(examples.selectExpr(f"{VALID_TEXT} AS text", spans_expr))
    feature_counts = aggregate(
        examples.mapInArrow(_toxic_features, "feature bigint"),
        ["feature"],
        n="count(*)",
    )
    features = np.asarray(
        feature_counts.orderBy(F.desc("n"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
    )
    if not len(features):
        return Tagger(
            features,
            LinearChainCRF(np.zeros(0), bias=-np.inf, coupling=0.0),
            np.array([-np.inf, 0, 0]),
        )
    crf = _fit_passage_crf(examples, features, max_sample)
    return Tagger(features, crf, _fit_pooling(examples, features, crf, max_sample))


def _tag_texts(texts: pa.Array, tagger: Tagger) -> pa.Array:
    tokens = tokenize(texts)
    marginals = _predict_marginals(tokens, tagger.features, tagger.chain)
    scores = sigmoid(
        (_pool_marginals(marginals, tokens.words.bounds) * tagger.pooling).sum(1)
    )
    return pa.StructArray.from_arrays(
        [scores, mask_to_spans(tokens, marginals >= 0.5)], ["score", "spans"]
    )


def tag_toxicity(
    documents: DataFrame, tagger: Tagger, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and toxic ``spans`` for each untruncated ``text``.

    A span is a run of words that each have a toxicity probability of at least 0.5, given as code point
    offsets ``[start, end)``. The score increases with the expected count and fraction of toxic words.
    Low probabilities are ignored, so length alone never makes a text toxic.

    Null and empty texts score the same as a text with no toxicity signal. Returns one row per input row,
    including duplicates; empty input gives empty output. Existing columns with these three names are replaced.
    """
    result = apply_text_udf(
        partial(_tag_texts, tagger=tagger),
        "score double, spans array<struct<start: bigint, end: bigint>>",
    )
    return unpack_columns(
        pack_columns(documents, found=result),
        score="found.score",
        predicted=f"int(found.score >= {literal(float(threshold))})",
        spans="found.spans",
    )
