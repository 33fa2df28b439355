"""Exact Jaccard similarity self-join of documents on word shingles, using T-occurrence search.

A set of n shingles can only be similar to sets that occur in at least T = threshold * n of its
posting lists. The join applies this bound in three stages, with no false negatives:

1. Prefiltering drops texts with too many shingles that occur in no other text, which is most texts.
2. Blocking skips each remaining text's T - 1 longest lists. Similar texts must share a short list, so
   each short list assigns its texts to one block. A block's most representative text is its pivot.
3. Within each block, DivideSkip merges the short lists and probes the long ones to count overlaps.
   Shingles found in most of a block use complement lists, which stay short for near-duplicate clusters.

Large blocks are searched in bounded slices that each include the pivot. Texts connected to the pivot
need no further search, so cost stays linear in the size of a near-duplicate cluster. Only unmatched texts,
which approach the threshold with many texts but meet it with few or none, are compared against every slice.
Texts and shingles are compared by 64-bit fingerprints, and identical texts are deduplicated before the search.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rosterpost.functions.sql import struct
from rosterpost.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    text_chunks,
    to_list_array,
)
from rosterpost.llm.divide_skip import all_links, linked_groups, ceil_fraction
from rosterpost.llm.frames import pack_columns, settle, unpack_columns, with_components
from rosterpost.llm.words import RollingHash, hash_words, sorted_sets, spaced_words
from rosterpost.operators.columns import set_columns
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich

MAX_SLICE_TEXTS = 1000
# The first pass replicates only the pivot to each slice, so it can afford to use smaller slices.
FIRST_SLICES_PER_SLICE = 25

_TEXT_KEY = "xxhash64(text)"


class JaccardConfig(NamedTuple):
    """Similarity settings and the shingle limit for each slice of a block.

    A text's shingles are its distinct n-grams of ``n_words`` words, after splitting on ASCII whitespace
    and lowercasing A-Z. A shorter text yields one shingle, and a text without words yields none.
    """

    n_words: int = 5
    min_similarity: float = 0.8
    slice_shingles: int = 500_000

    @property
    def threshold(self) -> Fraction:
        """The minimum similarity as a fraction, so that pairs exactly at the threshold match."""
        if not (0 < self.min_similarity <= 1 and self.n_words >= 1):
            raise ValueError(
                "the similarity must be above 0 and at most 1, and a shingle needs a word"
            )
        return Fraction(self.min_similarity).limit_denominator(1_000_000)


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle fingerprints in ascending order, and the per-text offsets."""
    words = spaced_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, n_words)
    n_shingles = np.where(word_counts > 0, word_counts - widths + 1, 0)
    hashes = RollingHash(hash_words(words)).of(
        concat_ranges(words.bounds[:-1], n_shingles), np.repeat(widths, n_shingles)
    )
    return sorted_sets(hashes, lengths_to_offsets(n_shingles))[:2]


def _prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's prefix length: the maximum number of its shingles a match can lack, plus a margin.

    For two similar sets, both prefixes contain their k lowest shared shingles, where k is the smaller margin.
    """
    return sizes - ceil_fraction(sizes, threshold) + _prefix_margin(sizes, threshold)


def _prefix_margin(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return ceil_fraction(sizes, threshold / 10)


def _extract_prefix_shingles(
    batches: Iterator[pa.RecordBatch], rule: JaccardConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_chunks(batch["text"]):
            shingles, offsets = shingle_sets(texts, rule.n_words)
            prefix_lengths = _prefix_lengths(np.diff(offsets), rule.threshold)
            keys = np.repeat(np.asarray(batch["key"][rows]), prefix_lengths)
            yield pa.record_batch(
                {
                    "key": keys,
                    "shingle": shingles[concat_ranges(offsets[:-1], prefix_lengths)],
                }
            )


def _prefilter_shingle_sets(
    batches: Iterator[pa.RecordBatch], rule: JaccardConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_chunks(batch["text"]):
            shingles, offsets = shingle_sets(texts, rule.n_words)
            sizes = np.diff(offsets)
            n_shared = _prefix_lengths(sizes, rule.threshold) - np.asarray(
                batch["n_lone"][rows].fill_null(0)
            )
            is_candidate = n_shared >= _prefix_margin(
                ceil_fraction(sizes, rule.threshold), rule.threshold
            )
            candidate_sets = to_list_array(
                shingles[np.repeat(is_candidate, sizes)],
                lengths_to_offsets(sizes * is_candidate),
            )
            yield pa.record_batch(
                {"key": batch["key"][rows], "size": sizes, "shingles": candidate_sets}
            )


def _sets(documents: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Return ``key``, ``size`` and ``shingles`` per distinct text; ``shingles`` is empty if it cannot match."""
    texts = documents.selectExpr(f"{_TEXT_KEY} AS key", "string(text) AS text")
    prefix_shingles = texts.mapInArrow(
        partial(_extract_prefix_shingles, rule=rule), "key bigint, shingle bigint"
    )
    singletons = aggregate(
        prefix_shingles, ["shingle"], key="min(key)", other="max(key)"
    ).filter("key = other")
    singleton_counts = settle(aggregate(singletons, ["key"], n_lone="count(*)"))
    with_counts = texts.dropDuplicates(["key"]).join(singleton_counts, "key", "left")
    return settle(
        with_counts.mapInArrow(
            partial(_prefilter_shingle_sets, rule=rule),
            "key bigint, size bigint, shingles array<bigint>",
        )
    )


def _short_posting_lists(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the entries of each text's short posting lists.

    ``reach`` is the maximum size of a match first found in that list. ``typicality`` measures the length
    of a text's shortest lists, and is highest for the original in a cluster of edited copies.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = sets.selectExpr("key", "size", "explode(shingles) AS shingle")
    list_lengths = aggregate(postings, ["shingle"], length="count(*)").filter(
        "length > 1"
    )
    ranked = set_columns(
        enrich(postings, list_lengths, ["shingle"], "inner"),
        n_from_here="bigint(row_number() OVER (PARTITION BY key ORDER BY length DESC, shingle))",
    )
    short_postings = ranked.filter(f"n_from_here * {denominator} >= size * {numerator}")
    return short_postings.selectExpr(
        *postings.columns,
        f"n_from_here * {numerator + denominator} div {numerator} - size AS reach",
        "sum(length) OVER (PARTITION BY key) / size AS typicality",
    )


def _assign_blocks(sets: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Return the ``key`` and ``size`` of each non-pivot member of each ``block``, with the block's ``n_slices``."""
    postings = settle(_short_posting_lists(sets, rule.threshold))
    # The smaller text of a candidate pair has reach >= size, so only those texts can represent a list (``host``).
    # Typicality is bucketed on a log scale so that overlapping lists tend to pick the same representative.
    representatives = aggregate(
        postings.filter("reach >= size"),
        ["shingle"],
        least_size="min(size)",
        most_reach="max(reach)",
        host="max_by(key, (floor(log2(typicality)), key))",
    )
    size_filtered = enrich(postings, representatives, ["shingle"], "inner").filter(
        "least_size <= reach AND size <= most_reach"
    )
    candidates = size_filtered.select("host", "key", "size", "typicality").distinct()
    pivots = aggregate(
        candidates, ["host"], block="max_by(key, (typicality, size, key))"
    )
    members = (
        enrich(candidates, pivots, ["host"], "inner")
        .filter("key <> block")
        .select("block", "key", "size")
        .distinct()
    )
    slice_counts = aggregate(
        members,
        ["block"],
        n_slices=_n_parts(rule.slice_shingles // FIRST_SLICES_PER_SLICE + 1),
    )
    return settle(enrich(members, slice_counts, ["block"], "inner"))


def _n_parts(shingles_per_slice: int, among: str = "true") -> str:
    """Build a SQL aggregate for a block's slice count, targeting ``shingles_per_slice`` and limiting texts per slice."""
    return f"sum(IF({among}, size + {shingles_per_slice // MAX_SLICE_TEXTS}, 0)) div {shingles_per_slice} + 1"


def _search(
    tasks: DataFrame, sets: DataFrame, rule: JaccardConfig, method: Callable
) -> DataFrame:
    """Find edges from ``a`` to ``b`` in each (``block``, ``slice``, ``lane``) group, including the block's pivot."""

    def find_edges(task: pa.Table) -> pa.Table:
        block = task["block"][0].as_py()
        shingles, offsets = from_list_array(task["shingles"])
        keys = np.asarray(task["key"])
        order = np.lexsort((keys, keys != block))
        sources, neighbors = zip(
            *method(
                [shingles[offsets[row] : offsets[row + 1]] for row in order],
                rule.threshold,
            )
        )
        a = keys[order[np.repeat(sources, list(map(len, neighbors)))]]
        b = keys[order[np.concatenate(neighbors)]]
        return pa.table({"block": np.full(len(a), block), "a": a, "b": b})

    group_keys = ["block", "slice", "lane"]
    with_pivots = tasks.selectExpr(
        *group_keys, "explode(array(key, block)) AS key"
    ).distinct()
    with_shingles = enrich(
        with_pivots, sets.filter("size(shingles) > 0").drop("size"), ["key"], "inner"
    )
    return settle(
        with_shingles.groupBy(*group_keys).applyInArrow(
            find_edges, "block bigint, a bigint, b bigint"
        )
    )


def _unmatched_text_tasks(members: DataFrame, shingles_per_slice: int) -> DataFrame:
    """Build tasks that pair each ``lane`` of a block's unmatched texts with every later ``slice`` exactly once.

    Unmatched texts fill a block's first slices and matched texts the rest, using as few slices as the limits allow.
    """
    slice_counts = aggregate(
        members,
        ["block"],
        n_lanes=_n_parts(shingles_per_slice, "NOT is_done"),
        n_others=_n_parts(shingles_per_slice, "is_done"),
        all_done="every(is_done)",
    )
    slice_pairs = enrich(
        members, settle(slice_counts.filter("NOT all_done")), ["block"], "inner"
    ).selectExpr(
        "block",
        "key",
        "IF(is_done, n_lanes + pmod(key, n_others), pmod(key, n_lanes)) AS own",
        "explode(sequence(0, IF(is_done, n_lanes, n_lanes + n_others) - 1)) AS met",
    )
    return slice_pairs.filter("own <> met").selectExpr(
        "block", "greatest(own, met) AS slice", "least(own, met) AS lane", "key"
    )


def _links(sets: DataFrame, rule: JaccardConfig, complete: bool) -> DataFrame:
    """Return all similar key pairs if ``complete``, otherwise just enough to preserve the connected components."""
    method = all_links if complete else linked_groups
    members = set_columns(_assign_blocks(sets, rule), slice="pmod(key, n_slices)")
    slice_edges = _search(set_columns(members, lane="0L"), sets, rule, method)

    multi_slice_members = members.filter("n_slices > 1").select("block", "key", "size")
    if multi_slice_members.isEmpty():
        return slice_edges.select("a", "b")
    matched = slice_edges.filter("false" if complete else "a = block").selectExpr(
        "block", "b AS key", "true AS is_done"
    )
    flagged = settle(
        multi_slice_members.join(matched, ["block", "key"], "left").fillna(
            {"is_done": False}
        )
    )
    if flagged.filter("NOT is_done").isEmpty():
        return slice_edges.select("a", "b")
    return slice_edges.union(
        _search(_unmatched_text_tasks(flagged, rule.slice_shingles), sets, rule, method)
    ).select("a", "b")


def _document_members(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each row's ``id``, ``size``, ``row_key`` (hash of id and text) and text ``key`` (null if no words)."""
    keyed = documents.selectExpr(
        "doc_id AS id", f"{_TEXT_KEY} AS key", "xxhash64(doc_id, text) AS row_key"
    )
    with_sizes = enrich(keyed, sets.select("key", "size"), ["key"])
    return settle(set_columns(with_sizes, key="CASE WHEN size > 0 THEN key END"))


def _cluster_documents(documents: DataFrame, rule: JaccardConfig) -> DataFrame:
    sets = _sets(documents, rule)
    return with_components(
        _document_members(documents, sets), _links(sets, rule, complete=False)
    )


def find_similar_groups(
    documents: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Null, empty and blank texts have no shingles and never match; all other texts are compared in full.
    Duplicate rows are preserved, and rows that share an id are each clustered by their own text. Rows with a
    null id match normally but never supply the component id. Other columns are ignored. Empty input returns no rows.
    """
    return _cluster_documents(documents, rule).selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id"
    )


def find_similar_pairs(
    documents: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs (``doc_a``, ``doc_b``) of similar distinct texts, and a membership table.

    Pairs identify each text by its lowest id. The membership table has each row's ``doc_id``, that id as
    ``representative``, and ``n_links``, the number of other similar rows. Edge cases are handled as in
    :func:`find_similar_groups`, but here runtime and output are quadratic in the size of a near-duplicate cluster.
    """
    sets = _sets(documents, rule)
    members = _document_members(documents, sets)
    texts = aggregate(
        members.filter("key IS NOT NULL"), ["key"], first="min(id)", copies="count(*)"
    )
    edges = (
        _links(sets, rule, complete=True)
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    for side in "ab":
        edges = enrich(
            edges, texts.toDF(side, f"first_{side}", f"copies_{side}"), [side], "inner"
        )
    edges = settle(edges)
    neighbor_counts = aggregate(
        edges.selectExpr("stack(2, a, copies_b, b, copies_a) AS (key, n)"),
        ["key"],
        n="sum(n)",
    )
    membership = enrich(
        members, texts.join(neighbor_counts, "key", "left"), ["key"]
    ).selectExpr(
        "id AS doc_id",
        "coalesce(first, id) AS representative",
        "coalesce(copies - 1, 0) + coalesce(n, 0) AS n_links",
    )
    return (
        edges.selectExpr(
            "least(first_a, first_b) AS doc_a", "greatest(first_a, first_b) AS doc_b"
        ),
        membership,
    )


def drop_near_duplicates(
    documents: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep only the lowest-id row of each :func:`find_similar_groups` group, preserving all columns.

    Ties are broken by row content. Texts without words belong to no group and are kept, but rows
    with the same id and text are always deduplicated.
    """
    clustered = set_columns(
        _cluster_documents(documents, rule), component="coalesce(component, row_key)"
    )
    representatives = aggregate(
        clustered, ["component"], row_key="min_by(row_key, (id IS NULL, id, row_key))"
    )
    non_text_struct = struct(column for column in documents.columns if column != "text")
    packed = pack_columns(
        documents,
        row_key="xxhash64(doc_id, text)",
        content=f"xxhash64(string({non_text_struct}))",
    )
    deduped = set_columns(
        packed, place="row_number() OVER (PARTITION BY row_key ORDER BY content)"
    ).filter("place = 1")
    return unpack_columns(
        deduped.join(settle(representatives.select("row_key")), "row_key", "left_semi")
    )
