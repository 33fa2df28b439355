"""Detect documents that contain benchmark items, even when an item is reordered or fragmented.

A seed is an n-gram of ``min_match`` words. Documents and items are joined on shared seeds. Candidate
pairs that could reach the coverage threshold are then aligned by greedy string tiling; coverage is
the fraction of the item's words covered by tiles. Words are lowercased runs of letters and digits, so
matching ignores punctuation and layout. In scripts written without spaces, each character with its
combining marks counts as a word.

The corpus is read once and never shuffled. A size-capped Bloom filter of the benchmark's seeds reduces
each text to the spans that could be part of a tile. A benchmark that saturates the filter only sends
more false positives to the join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rosterpost.functions.sql import literal
from rosterpost.llm.arrays import (
    VALID_TEXT,
    from_list_array,
    text_chunks,
    to_list_array,
)
from rosterpost.llm.frames import pack_columns, settle, unpack_columns
from rosterpost.llm.tiling import Tile, greedy_tiles
from rosterpost.llm.words import RollingHash, bare_words, hash_words, ngram_starts
from rosterpost.operators.columns import set_columns
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich

MIN_MATCH = 4
MIN_COVERAGE = 0.5
MAX_FILTER_SLOTS = 1 << 21
# Seeds that appear in more than this many items are treated as template boilerplate.
BOILERPLATE_ITEM_THRESHOLD = 8

_UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tibetan Tai_Le New_Tai_Lue Tai_Tham Tai_Viet "
    "Javanese Balinese"
).split()
# The kana length and voicing marks belong to no specific Unicode script, so they are listed explicitly.
_UNSPACED_CHARACTER = (
    "[" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS) + r"ーｰﾞﾟ]\p{M}*"
)
_NON_ASCII_PUNCTUATION = r"[^\P{P}\x00-\x7f]"

# Four 6-bit fields of a seed hash select its bits within a 64-bit Bloom filter slot.
_BIT_FIELDS = (40, 46, 52, 58)
_TILES_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))
_TILES_SQL_TYPE = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in Tile._fields)}>>"
)


def _extract_words_and_seeds(texts: pa.Array, min_match: int) -> tuple[np.ndarray, ...]:
    """Return word hashes, word offsets, seed hashes, seed offsets and the index of each seed's first word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    words = bare_words(
        pc.replace_substring_regex(normalized, _UNSPACED_CHARACTER, r" \0 ")
    )
    hashes = hash_words(words)
    starts, seed_offsets = ngram_starts(words.bounds, min_match)
    return (
        hashes,
        words.bounds,
        RollingHash(hashes).of(starts, min_match),
        seed_offsets,
        starts,
    )


def _tokenize_benchmark_items(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in text_chunks(batch["text"]):
            words, word_offsets, seeds, seed_offsets, _ = _extract_words_and_seeds(
                texts, min_match
            )
            columns = {
                "item_words": to_list_array(words, word_offsets),
                "seeds": to_list_array(seeds, seed_offsets),
            }
            yield pa.record_batch({"item": batch["item"][row_slice], **columns})


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    n_slots = min(1 << (4 * seeds.count()).bit_length(), MAX_FILTER_SLOTS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_FIELDS
    )
    slot_bits = aggregate(
        set_columns(seeds, slot=f"seed & {n_slots - 1}"),
        ["slot"],
        bits=f"bit_or({mask})",
    ).toArrow()
    slots = np.zeros(n_slots, np.int64)
    slots[np.asarray(slot_bits["slot"])] = np.asarray(slot_bits["bits"])
    return slots


def _probe_bloom_filter(seeds: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    bits = slots[seeds & (len(slots) - 1)]
    indices = np.flatnonzero(bits)
    for shift in _BIT_FIELDS:
        indices = indices[(bits[indices] >> ((seeds[indices] >> shift) & 63)) & 1 == 1]
    return indices


def _extract_candidate_excerpts(
    batches: Iterator[pa.RecordBatch], slots: Broadcast, min_match: int
) -> Iterator[pa.RecordBatch]:
    """For each text with Bloom filter hits, emit those ``seeds``, the ``words`` they cover and their ``positions``."""
    for batch in batches:
        for row_slice, texts in text_chunks(batch["text"]):
            words, word_offsets, seeds, seed_offsets, starts = _extract_words_and_seeds(
                texts, min_match
            )
            hits = _probe_bloom_filter(seeds, slots.value)
            covered = np.unique(starts[hits, None] + np.arange(min_match))
            covered_offsets = np.searchsorted(covered, word_offsets)
            n_covered = np.diff(covered_offsets)
            columns = {
                "key": batch["key"][row_slice],
                "seeds": to_list_array(
                    seeds[hits], np.searchsorted(hits, seed_offsets)
                ),
                "words": to_list_array(words[covered], covered_offsets),
                "positions": to_list_array(
                    covered - np.repeat(word_offsets[:-1], n_covered), covered_offsets
                ),
            }
            yield pa.record_batch(columns).filter(n_covered > 0)


def _select_join_seeds(
    seeds: DataFrame, min_match: int, threshold_sql: str
) -> DataFrame:
    """Select the seeds to use as join keys, with ``n_granted``, the number of item words assumed to match.

    A phrase shared by many items would pair each of them with every document containing it. These
    boilerplate seeds are excluded when they cannot reach the coverage threshold on their own, since
    any leak must then contain other seeds too.
    """
    template_flags = aggregate(
        seeds.select("seed", "item").distinct(),
        ["seed"],
        is_template=f"count(*) > {BOILERPLATE_ITEM_THRESHOLD}",
    )
    n_new_words = f"least({min_match}, place - lag(place) OVER (PARTITION BY item, is_template ORDER BY place))"
    flagged = set_columns(
        enrich(seeds, template_flags, ["seed"], "inner"),
        n_new=f"IF(is_template, {n_new_words}, 0)",
    )
    flagged = set_columns(flagged, n_template="sum(n_new) OVER (PARTITION BY item)")
    flagged = set_columns(
        flagged, n_granted=f"IF(n_template / n_words {threshold_sql}, 0, n_template)"
    )
    join_seeds = flagged.filter("n_granted = 0 OR NOT is_template")
    return aggregate(
        join_seeds, ["seed", "item", "n_words", "n_granted"], n_places="count(*)"
    )


def _compute_pair_tiles(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    def split_rows(list_array: pa.Array) -> list[np.ndarray]:
        values, offsets = from_list_array(list_array)
        return np.split(values, offsets[1:-1])

    for batch in batches:
        tiles, coverages = [], []
        for item_words, doc_words, positions in zip(
            split_rows(batch["item_words"]),
            split_rows(batch["words"]),
            split_rows(batch["positions"]),
        ):
            # Insert a non-matching sentinel at each gap in the excerpt so that tiles cannot span it.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            positions = np.insert(positions, gaps, -1).tolist()
            pair_tiles = greedy_tiles(
                item_words, np.insert(doc_words, gaps, 0), min_match
            )
            tiles.append(
                sorted(
                    (item_start, positions[excerpt_start], n_words)
                    for item_start, excerpt_start, n_words in pair_tiles
                )
            )
            coverages.append(sum(tile.n_words for tile in pair_tiles) / len(item_words))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "item": batch["item"],
                "coverage": coverages,
                "tiles": pa.array(tiles, _TILES_ARROW_TYPE),
            }
        )


def _find_leaks_by_key(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the ``coverage`` and ``tiles`` for each pair of text hash (``key``) and leaked ``item_id``."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a match needs a word, and the coverage must be above 0 and at most 1"
        )
    threshold_sql = f">= {literal(float(min_coverage))}"
    keyed_items = benchmark.selectExpr(
        "xxhash64(item_id, text) AS item", "item_id", f"{VALID_TEXT} AS text"
    ).distinct()
    items = keyed_items.drop("item_id").mapInArrow(
        partial(_tokenize_benchmark_items, min_match=min_match),
        "item bigint, item_words array<bigint>, seeds array<bigint>",
    )
    items = settle(items)
    seeds = items.selectExpr(
        "item", "size(item_words) AS n_words", "posexplode(seeds) AS (place, seed)"
    )

    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds)
    )
    excerpts = documents.selectExpr(
        "xxhash64(text) AS key", f"{VALID_TEXT} AS text"
    ).mapInArrow(
        partial(_extract_candidate_excerpts, slots=bloom_filter, min_match=min_match),
        "key bigint, seeds array<bigint>, words array<bigint>, positions array<bigint>",
    )
    excerpts = settle(excerpts.dropDuplicates(["key"]))

    seed_matches = excerpts.selectExpr("key", "explode(seeds) AS seed").join(
        _select_join_seeds(seeds, min_match, threshold_sql), "seed"
    )
    coverage_upper_bound = (
        f"(max(n_granted) + {min_match} * sum(n_places)) / max(n_words)"
    )
    pairs = (
        aggregate(seed_matches, ["key", "item"], at_most=coverage_upper_bound)
        .filter(f"at_most {threshold_sql}")
        .select("key", "item")
    )
    pairs = enrich(
        enrich(pairs, excerpts.drop("seeds"), ["key"], "inner"),
        items.drop("seeds"),
        ["item"],
        "inner",
    )
    tiled = pairs.mapInArrow(
        partial(_compute_pair_tiles, min_match=min_match),
        f"key bigint, item bigint, coverage double, tiles {_TILES_SQL_TYPE}",
    )
    return settle(
        enrich(
            tiled.filter(f"coverage {threshold_sql}"),
            keyed_items.drop("text"),
            ["item"],
            "inner",
        ).drop("item")
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return every (``doc_id``, ``item_id``) pair whose tiles cover at least ``min_coverage`` of the item.

    Includes the ``coverage`` and the ``tiles``, whose starts are zero-based word positions; in scripts written
    without spaces, each character is a word. Null or empty texts and items shorter than ``min_match`` words
    never match. Duplicate document rows are preserved, duplicate items count once, and null IDs are
    passed through. Texts are never truncated, and either table may be empty.
    """
    keyed_documents = documents.selectExpr("doc_id", "xxhash64(text) AS key")
    return keyed_documents.join(
        _find_leaks_by_key(documents, benchmark, min_match, min_coverage), "key"
    ).drop("key")


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of leaked items (``n_items``).

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by lowest
    ``item_id``; clean documents get null and 0. Edge cases are handled as in :func:`find_leaks`, other
    columns are ignored, and an empty benchmark leaves every document clean.
    """
    leaks = _find_leaks_by_key(documents, benchmark, min_match, min_coverage)
    leak_summary = aggregate(
        leaks,
        ["key"],
        n_items="count(*)",
        item_id="min_by(item_id, (-coverage, item_id))",
        coverage="max(coverage)",
    )
    flagged = enrich(
        documents.selectExpr("doc_id", "xxhash64(text) AS key"), leak_summary, ["key"]
    )
    return flagged.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(coverage, 0D) AS coverage",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, preserving all columns."""
    contaminated_keys = settle(
        _find_leaks_by_key(documents, benchmark, min_match, min_coverage)
        .select("key")
        .distinct()
    )
    return unpack_columns(
        pack_columns(documents, key="xxhash64(text)").join(
            contaminated_keys, "key", "left_anti"
        )
    )
