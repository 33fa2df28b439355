"""Document quality scoring with a Bradley-Terry model.

A document's strength is a weighted sum of its text features, and the probability that one document is
preferred to another is the logistic function of the difference in strength. Preferences identify only
these differences, so the quality threshold is set at a quantile of the strengths across the corpus.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterpost.functions.sql import literal
from rosterpost.llm.arrays import (
    from_list_array,
    apply_text_udf,
    reduce_rows,
    to_list_array,
)
from rosterpost.llm.frames import bounded_sample, pack_columns, settle, unpack_columns
from rosterpost.llm.labels import majority_vote_labels
from rosterpost.llm.logistic import fit_logistic
from rosterpost.llm.words import (
    RollingHash,
    bare_words,
    between,
    hash_words,
    is_alphanumeric,
    is_space,
    ngram_starts,
    sorted_sets,
    text_bytes,
)
from rosterpost.operators.columns import set_columns
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich

MAX_LABELS = 20_000
MAX_PAIRS = 100_000
PAIRS_PER_LABEL = 4
L2_PENALTY = 1e-5

# Strengths are binned at this width and clipped to this magnitude to bound the histogram size.
_BIN_WIDTH = 0.01
_MAX_STRENGTH = 500


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute vocabulary-independent features of each full text, scaled to roughly [0, 1].

    Smoothing constants in the denominators prevent extreme values for very short texts. The square
    root of each feature is also included, to give small values more weight.
    """
    data, byte_offsets = text_bytes(texts)
    words = bare_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)

    def rate_per_byte(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), byte_offsets)) / (
            np.diff(byte_offsets) + 50
        )

    def rate_per_word(counts: np.ndarray) -> np.ndarray:
        return counts / (n_words + 10)

    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    _, distinct_word_offsets, term_frequencies = sorted_sets(hashes, words.bounds)
    bigram_starts, bigram_offsets = ngram_starts(words.bounds, 2)
    trigram_starts, trigram_offsets = ngram_starts(words.bounds, 3)
    _, distinct_trigram_offsets, _ = sorted_sets(
        RollingHash(hashes).of(trigram_starts, 3), trigram_offsets
    )
    features = {
        "capitals": rate_per_byte(between(data, "A", "Z")),
        "digits": rate_per_byte(between(data, "0", "9")),
        "stops": rate_per_byte(is_period_or_comma),
        "symbols": rate_per_byte(
            ~(is_alphanumeric(data) | is_space(data) | is_period_or_comma)
        ),
        "line_breaks": rate_per_byte(data == ord("\n")),
        "short_words": rate_per_word(
            reduce_rows(np.add, lengths <= 3, words.bounds) + 3
        ),
        "long_words": rate_per_word(reduce_rows(np.add, lengths > 20, words.bounds)),
        "repeated_words": rate_per_word(n_words - np.diff(distinct_word_offsets)),
        "commonest_word": rate_per_word(
            reduce_rows(np.maximum, term_frequencies, distinct_word_offsets)
        ),
        "stutters": rate_per_word(
            reduce_rows(
                np.add,
                hashes[bigram_starts] == hashes[bigram_starts + 1],
                bigram_offsets,
            )
        ),
        "repeated_triples": rate_per_word(
            np.diff(trigram_offsets) - np.diff(distinct_trigram_offsets)
        ),
        "length": n_words / (n_words + 100),
    }
    return features | {
        f"{name}_root": np.sqrt(values) for name, values in features.items()
    }


def _feature_vectors(texts: pa.Array) -> pa.Array:
    matrix = np.column_stack(list(text_features(texts).values()))
    return to_list_array(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])


def preferences_from_labels(
    labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Build pairs of a ``winner`` (``label`` 1) and a ``loser`` (``label`` 0) from at most ``max_labels`` documents.

    Each majority-class document appears in ``PAIRS_PER_LABEL`` pairs. Returns no pairs if either class is empty.
    """
    sample = bounded_sample(majority_vote_labels(labels), max_labels).toArrow()
    class_indices = [
        np.flatnonzero(np.asarray(sample["label"]) == label) for label in (1, 0)
    ]
    n_pairs = (
        PAIRS_PER_LABEL * max(map(len, class_indices))
        if all(map(len, class_indices))
        else 0
    )
    shuffle = np.random.default_rng(0).permutation
    winners, losers = (
        sample["doc_id"].take(shuffle(np.resize(indices, n_pairs)))
        for indices in class_indices
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> dict[str, float]:
    """Fit a weight for each text feature from at most ``max_pairs`` (``winner``, ``loser``) id pairs.

    Pairs with a null or unknown id are skipped. If rows share an id, one text is chosen deterministically.
    With no valid pairs, all weights are 0 and every document has the same strength.
    """
    feature_names = list(text_features(pa.array([""])))
    pairs = bounded_sample(
        preferences.select("winner", "loser").dropna(), max_pairs
    ).toArrow()
    doc_ids = pa.table(
        {
            "doc_id": pc.unique(
                pa.concat_arrays([side.combine_chunks() for side in pairs.columns])
            )
        }
    )
    texts = documents.join(
        F.broadcast(documents.sparkSession.createDataFrame(doc_ids)),
        "doc_id",
        "left_semi",
    )
    featurized = texts.select(
        "doc_id", apply_text_udf(_feature_vectors, "array<double>").alias("features")
    )
    doc_features = aggregate(featurized, ["doc_id"], features="min(features)").toArrow()

    features = from_list_array(doc_features["features"])[0].reshape(
        -1, len(feature_names)
    )
    winners, losers = (
        np.asarray(pc.index_in(side, doc_features["doc_id"]).fill_null(-1))
        for side in pairs.columns
    )
    is_valid = (winners >= 0) & (losers >= 0)
    return dict(
        zip(
            feature_names,
            fit_logistic(
                features[winners[is_valid]] - features[losers[is_valid]], L2_PENALTY
            ).tolist(),
        )
    )


def predict_strength(weights: dict[str, float]) -> Column:
    """Return a column with the strength of each full ``text``, treating null as an empty string."""

    def compute_weighted_sum(texts: pa.Array) -> pa.Array:
        return pa.array(
            sum(weights[name] * values for name, values in text_features(texts).items())
        )

    return apply_text_udf(compute_weighted_sum, "double")


def rate_documents(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Materialize ``doc_id`` and ``strength`` for every row, including duplicates and rows with null ids.

    Identical texts of any length get the same strength. Other columns are ignored. Empty input returns no rows.
    """
    return settle(
        documents.select("doc_id", predict_strength(weights).alias("strength"))
    )


class Quantiles(NamedTuple):
    """Candidate quality thresholds, where ``shares[i]`` is the fraction of the corpus below ``cuts[i]``.

    Thresholds never split ties, and the first rejects nothing. ``mistakes`` counts the labelled documents
    misclassified at each threshold, and ``gaps`` is the distance between the non-empty bins on either side.
    """

    shares: np.ndarray
    cuts: np.ndarray
    gaps: np.ndarray
    mistakes: np.ndarray

    def at(self, fraction: float) -> float:
        """Return the highest threshold that rejects at most ``fraction`` of the corpus."""
        return float(
            self.cuts[max(np.searchsorted(self.shares, fraction, "right") - 1, 0)]
        )

    def best_share(self) -> float:
        """Return the rejection rate with the fewest errors, breaking ties by widest gap; 0 without labels."""
        return float(self.shares[np.lexsort((-self.gaps, self.mistakes))[0]])


def strength_quantiles(
    strengths: DataFrame, labels: DataFrame | None = None
) -> Quantiles:
    """Compute strength quantiles over all documents from an exact histogram."""
    labelled = (
        set_columns(strengths, label="NULL")
        if labels is None
        else enrich(strengths, majority_vote_labels(labels), ["doc_id"])
    )
    clipped = f"greatest(least(strength, {_MAX_STRENGTH}), -{_MAX_STRENGTH})"
    binned = set_columns(labelled, bin=f"floor({clipped} / {_BIN_WIDTH})")
    histogram = aggregate(
        binned,
        ["bin"],
        n="count(*)",
        n_good="count_if(label = 1)",
        n_bad="count_if(label = 0)",
    )
    bins, counts, n_positive, n_negative = np.array(
        sorted(histogram.collect()) or [(0, 1, 0, 0)]
    ).T
    gap_starts = np.concatenate([[bins[0] - 2 / _BIN_WIDTH], bins[:-1] + 1])
    return Quantiles(
        shares=(np.cumsum(counts) - counts) / counts.sum(),
        cuts=(gap_starts + bins) / 2 * _BIN_WIDTH,
        gaps=np.concatenate([[np.inf], np.diff(bins)]),
        mistakes=np.cumsum(n_positive) - n_positive + np.cumsum(n_negative[::-1])[::-1],
    )


def score_documents(strengths: DataFrame, threshold: float) -> DataFrame:
    """Add ``score`` (win probability against a document at the threshold) and ``predicted`` (1 if score >= 0.5)."""
    scored = set_columns(
        strengths, score=f"1 / (1 + exp({literal(float(threshold))} - strength))"
    )
    return set_columns(scored, predicted="int(score >= 0.5)")


def drop_low_quality(
    documents: DataFrame, weights: dict[str, float], threshold: float
) -> DataFrame:
    """Keep rows predicted to be high quality, without a shuffle. All columns are preserved regardless of name."""
    return unpack_columns(
        score_documents(
            pack_columns(documents, strength=predict_strength(weights)), threshold
        ).filter("predicted = 1")
    )
