"""Edit-distance similarity joins, implemented as equi-joins on signatures.

Two strings within the maximum distance always share a signature, so there are no false negatives.
Each candidate pair is then verified against the full strings.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from rosterpost.functions.sql import quote
from rosterpost.operators.columns import set_columns, union_all
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich, join_many_to_many
from rosterpost.workspace import materialize

LONG_TEXT_THRESHOLD = 40
SMALL_BLOCK_THRESHOLD = 32


def _deletion_variants(text: str, distance: int) -> str:
    """Build SQL that hashes each variant with up to ``distance`` deletions. Similar strings share a variant."""
    # Deletion positions increase from left to right; positions past the end delete nothing.
    position_vars = ["0", *(f"cut{index}" for index in range(1, distance + 1))]
    substrings = [
        f"substring({text}, {left} + 1, {right} - {left} - 1)"
        for left, right in pairwise(position_vars)
    ]
    substrings.append(f"substring({text}, {position_vars[-1]} + 1)")
    variants = f"array(xxhash64(concat({', '.join(substrings)})))"
    for index in range(distance, 0, -1):
        positions = (
            f"sequence({position_vars[index - 1]} + 1, length({text}) + {index})"
        )
        variants = (
            f"flatten(transform({positions}, {position_vars[index]} -> {variants}))"
        )
    return f"array_distinct({variants})"


def _segments(text: str, distance: int) -> str:
    """Build SQL that hashes the segments of a long string, which would have too many deletion variants.

    If the shorter of two similar strings is split into ``distance + 1`` segments, at least one is unedited
    and appears in the other string, shifted by at most ``distance`` (Li et al., "Pass-Join", 2011).
    """
    n_segments = distance + 1
    widths = f"sequence(int((length({text}) - {distance}) / {n_segments}), int(length({text}) / {n_segments}))"
    segment_hash = (
        f"xxhash64(i, substring({text}, greatest(i * width + shift, 0) + 1, width))"
    )
    shifted_hashes = (
        f"transform(sequence(-{distance}, {distance}), shift -> {segment_hash})"
    )
    segment_hashes = (
        f"flatten(transform(sequence(0, {distance}), i -> {shifted_hashes}))"
    )
    return f"array_distinct(flatten(transform({widths}, width -> {segment_hashes})))"


def _short_signatures(text: str, distance: int) -> str:
    return f"IF(length({text}) <= {LONG_TEXT_THRESHOLD + distance}, {_deletion_variants(text, distance)}, array())"


def _long_signatures(text: str, distance: int) -> str:
    return f"IF(length({text}) > {LONG_TEXT_THRESHOLD}, {_segments(text, distance)}, array())"


def _common_prefix_length(text: str) -> str:
    """Build a SQL aggregate for a group's common prefix length, found by comparing its min and max strings."""
    char_matches = (
        f"zip_with(split(min({text}), ''), split(max({text}), ''), (a, b) -> a <=> b)"
    )
    return f"int(array_position(array_append({char_matches}, false), false)) - 1"


def explode_signatures(
    df: DataFrame,
    block_keys: Sequence[str],
    text: str,
    distance: int,
    small_block_threshold: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Explode to one row per ``_signature``. Strings in a block that are within ``distance`` share at least one.

    Long, mostly identical strings would form oversized buckets on their shared segments. A bucket's common
    prefix and suffix do not affect distances within it, so they are stripped and signatures are recomputed
    from the remainder.
    """
    columns = list(map(quote, df.columns))
    text = quote(text)
    bucket_keys = [*block_keys, "_signature"]
    segments = df.selectExpr(
        "*", f"explode({_long_signatures(text, distance)}) AS _signature"
    )
    bucket_stats = aggregate(
        segments,
        bucket_keys,
        _n_texts="count(*)",
        _head=_common_prefix_length(text),
        _tail=f"least({_common_prefix_length(f'reverse({text})')}, min(length({text})) - ({_common_prefix_length(text)}))",
    )
    segments = enrich(
        segments,
        bucket_stats.filter(f"_n_texts > {small_block_threshold}"),
        bucket_keys,
    )

    trimmed = (
        segments.filter("_head + _tail > 0")
        .select(*columns, "_head", "_tail")
        .distinct()
    )
    trimmed = set_columns(
        trimmed, _rest=f"substring({text}, _head + 1, length({text}) - _head - _tail)"
    )
    signatures_expr = f"concat({_short_signatures('_rest', distance)}, {_long_signatures('_rest', distance)})"
    trimmed_signatures = trimmed.selectExpr(
        "*", f"explode({signatures_expr}) AS _inner"
    ).selectExpr(
        *columns,
        f"xxhash64(_inner, left({text}, _head), right({text}, _tail)) AS _signature",
    )
    untrimmed_signatures = segments.filter("coalesce(_head + _tail, 0) = 0").select(
        *columns, "_signature"
    )
    short_signatures = df.selectExpr(
        "*", f"explode({_short_signatures(text, distance)}) AS _signature"
    )
    return union_all([short_signatures, untrimmed_signatures, trimmed_signatures])


def find_similar_pairs(
    df: DataFrame,
    block_keys: Sequence[str],
    text: str,
    distance: int,
    small_block_threshold: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Find the distinct pairs of rows in each block whose strings are within the edit distance.

    Returns the blocking keys, the remaining columns as structs ``a`` and ``b``, and ``distance``.
    Strings must be unique within a block. Blocks with up to ``small_block_threshold`` strings are
    compared pairwise. In larger blocks, only rows that share a signature are compared, and skewed
    signatures are split across tasks.
    """
    block_sizes = aggregate(df, block_keys, _size="count(*)").filter("_size > 1")
    # Exploding signatures multiplies the row count, so repartition first to spread out large blocks.
    repartitioned = materialize(
        enrich(df, block_sizes, block_keys, "inner").repartition(*block_keys, text)
    )
    signatures = repartitioned.filter(f"_size <= {small_block_threshold}").selectExpr(
        "*", "0L AS _signature"
    )
    if not (
        large_blocks := repartitioned.filter(f"_size > {small_block_threshold}")
    ).isEmpty():
        signatures = materialize(
            union_all(
                [
                    signatures,
                    explode_signatures(
                        large_blocks, block_keys, text, distance, small_block_threshold
                    ),
                ]
            )
        )

    value_columns = ", ".join(
        quote(column) for column in df.columns if column not in block_keys
    )
    a, b = (
        signatures.selectExpr(
            *block_keys, "_signature", f"struct({value_columns}) AS {side}"
        )
        for side in "ab"
    )
    candidates = join_many_to_many(a, b, [*block_keys, "_signature"]).filter(
        f"a.{quote(text)} < b.{quote(text)}"
    )
    candidates = candidates.selectExpr(
        *block_keys,
        "a",
        "b",
        f"levenshtein(a.{quote(text)}, b.{quote(text)}, {distance}) AS distance",
    )
    return candidates.filter("distance >= 0").distinct()
