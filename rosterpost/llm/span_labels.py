"""Token-level labels for the toxicity tagger, inferred from document-level labels.

A cue is a word or stem that occurs almost exclusively in toxic documents. Cues with strong evidence are
always selected. Weaker ones are added greedily, as long as they cover toxic documents that no
selected cue covers yet. Occurrences of the cues in toxic documents are labelled as toxic tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterpost.functions.sql import literal
from rosterpost.llm.arrays import (
    VALID_TEXT,
    lengths_to_offsets,
    from_list_array,
    owners,
    apply_text_udf,
    reduce_rows,
    text_chunks,
    to_list_array,
)
from rosterpost.llm.frames import bounded_sample, settle
from rosterpost.llm.labels import majority_vote_labels
from rosterpost.llm.ngram_join import shingle_sets
from rosterpost.llm.word_features import NO_FEATURE, mask_to_spans, tokenize
from rosterpost.llm.words import sorted_sets
from rosterpost.operators.grouping import aggregate

MAX_EXAMPLES = 10_000
MIN_PRECISION = 0.7
# Log-likelihood ratio thresholds; about one in 100 million features reaches the first by chance.
STRONG_EVIDENCE = 18.0
MIN_EVIDENCE = 6.0
# Minimum fraction of toxic documents that a weaker cue must newly cover.
MIN_GAIN = 0.003


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    return pa.array(reduce_rows(np.minimum, *shingle_sets(texts, 5), np.int64))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``label`` and ``text`` rows, dropping near-duplicates so their words are not all mistaken for cues."""
    sample = F.broadcast(bounded_sample(majority_vote_labels(labels), max_examples))
    texts = (
        documents.selectExpr("doc_id", f"{VALID_TEXT} AS text")
        .filter("text <> ''")
        .join(sample, "doc_id")
    )
    texts = aggregate(texts, ["doc_id", "label"], text="min(text)")
    with_signatures = texts.withColumn(
        "signature", apply_text_udf(_min_shingle_hash, "bigint")
    )
    return settle(
        aggregate(with_signatures, ["signature", "label"], text="min(text)").drop(
            "signature"
        )
    )


def _document_feature_sets(
    word_features: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Apply :func:`sorted_sets` to each text's word features, keeping only the entries selected by ``mask``."""
    return sorted_sets(word_features[mask], lengths_to_offsets(mask.sum(1))[offsets])


def _feature_masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each feature's sublinear term frequency over toxic and clean texts, per chunk."""
    for batch in batches:
        for rows, texts in text_chunks(batch["text"]):
            tokens = tokenize(texts)
            word_features = tokens.features[tokens.kinds]
            features, offsets, counts = _document_feature_sets(
                word_features, word_features != NO_FEATURE, tokens.words.bounds
            )
            is_toxic = np.asarray(batch["label"][rows])[owners(offsets)]
            log_tf = 1 + np.log(counts)
            encoded = pa.array(features).dictionary_encode()
            weights = {
                "n_toxic": is_toxic,
                "toxic": log_tf * is_toxic,
                "clean": log_tf * (1 - is_toxic),
            }
            sums = {
                name: np.bincount(encoded.indices, values).astype(float)
                for name, values in weights.items()
            }
            yield pa.record_batch({"feature": encoded.dictionary, **sums})


def _rank_candidate_features(examples: DataFrame) -> pa.Table:
    """Return the sample's features associated with the toxic class, sorted by descending ``evidence``."""
    (toxic_prior,) = examples.selectExpr(
        "(sum(label * length(text)) + 1) / (sum(length(text)) + 2)"
    ).first()
    partial_sums = examples.mapInArrow(
        _feature_masses, "feature bigint, n_toxic double, toxic double, clean double"
    )
    totals = aggregate(
        partial_sums,
        ["feature"],
        **{name: f"round(sum({name}), 6)" for name in partial_sums.columns[1:]},
    )
    evidence_expr = " + ".join(
        f"coalesce({column} * ln({column} / (toxic + clean) / {literal(prior)}), 0)"
        for column, prior in (
            ("toxic", toxic_prior or 0.5),
            ("clean", 1 - (toxic_prior or 0.5)),
        )
    )
    candidates = totals.filter(
        f"n_toxic >= 2 AND toxic >= {max(MIN_PRECISION, toxic_prior or 0)} * (toxic + clean)"
    )
    scored = candidates.selectExpr("feature", f"{evidence_expr} AS evidence").filter(
        f"evidence >= {MIN_EVIDENCE}"
    )
    return scored.orderBy(F.desc("evidence"), "feature").toArrow()


def _select_cues(
    evidence: np.ndarray, candidate_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the selected cues, given the indices of the candidates in each toxic document."""
    is_selected = evidence >= STRONG_EVIDENCE
    doc_indices = owners(offsets)
    while True:
        is_covered = reduce_rows(
            np.logical_or, is_selected[candidate_indices], offsets, bool
        )
        gains = np.bincount(
            candidate_indices[~is_covered[doc_indices]], minlength=len(evidence)
        )
        scores = evidence * gains * (gains >= MIN_GAIN * len(is_covered))
        if not scores.any():
            return is_selected
        is_selected[scores.argmax()] = True


def find_cues(examples: DataFrame) -> np.ndarray:
    """Find the features that predict toxicity in a bounded sample of ``text`` and ``label`` rows."""
    candidates = _rank_candidate_features(examples)
    features = np.asarray(candidates["feature"])

    def find_candidate_indices(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        feature_indices = tokens.numbered(features)[tokens.kinds]
        return to_list_array(
            *_document_feature_sets(
                feature_indices, feature_indices >= 0, tokens.words.bounds
            )[:2]
        )

    toxic_docs = (
        examples.filter("label = 1")
        .select(apply_text_udf(find_candidate_indices, "array<int>").alias("held"))
        .toArrow()
    )
    return features[
        _select_cues(
            np.asarray(candidates["evidence"]), *from_list_array(toxic_docs["held"])
        )
    ]


def spans_from_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and inferred toxic ``spans`` for at most ``max_examples`` documents with a ``label`` (1 = toxic).

    Null ids, labels and texts are skipped, and duplicate labels are resolved by majority vote. If rows
    share an id, the text that sorts first is used. Clean documents have no spans.
    """
    examples = _sample_examples(documents, labels, max_examples)
    cues = find_cues(examples)

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        return mask_to_spans(tokens, (tokens.numbered(cues) >= 0).any(1)[tokens.kinds])

    with_spans = examples.withColumn(
        "spans",
        apply_text_udf(find_cue_spans, "array<struct<start: bigint, end: bigint>>"),
    )
    return with_spans.selectExpr("text", "IF(label = 1, spans, array()) AS spans")
