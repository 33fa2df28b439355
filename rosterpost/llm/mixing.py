"""Weighted source mixing by hash-threshold sampling, in pure Spark SQL.

A source's target is a number of full epochs plus a remainder. Each document gets a sampling hash, and
the remainder is filled by the documents whose hash is at most a threshold. The threshold is derived
from a histogram of word counts by source and hash prefix. Only the boundary bucket is refined, using
longer prefixes, until it contains a single document. This avoids sorting the documents.

The hash is independent of the budget, so the mix for a smaller budget is a subset of every larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterpost.functions.sql import literal, literals
from rosterpost.llm.frames import pack_columns, settle, unpack_columns
from rosterpost.operators.columns import set_columns
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_N_WORDS = f"bigint(coalesce(regexp_count(text, {literal(WORD_PATTERN)}), 0))"
_SAMPLE_HASH_BITS = 56
_BITS_PER_LEVEL = 8


def _sample_hash(seed: int) -> str:
    return (
        f"shiftrightunsigned(xxhash64({seed}, doc_id, text), {64 - _SAMPLE_HASH_BITS})"
    )


def measure_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize ``doc_id``, ``source``, ``size`` (word count, 0 for null text) and ``draw`` (sampling hash)."""
    return settle(
        documents.selectExpr(
            "doc_id", "source", f"{_N_WORDS} AS size", f"{_sample_hash(seed)} AS draw"
        )
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight that fill the budget, limiting each source to its ``cap``."""
    words_per_weight = 0.0
    while True:
        is_capped = f"cap <= weight * {literal(words_per_weight)}"
        target_words, capped_words, uncapped_weight = sources.selectExpr(
            f"sum(source_size) * {literal(budget)}",
            f"sum(IF({is_capped}, cap, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if (
            not uncapped_weight
            or (estimate := (target_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = estimate


def _compute_source_targets(
    doc_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    weights = aggregate(weights, ["source"], weight="sum(double(weight))")
    sources = enrich(
        aggregate(doc_stats, ["source"], source_size="sum(size)"),
        weights,
        ["source"],
        null_safe=True,
    )
    sources = settle(
        set_columns(
            sources,
            weight="greatest(weight, 0D)",
            cap=f"source_size * {literal(max_epochs)}",
        )
    )
    budget_structs = (
        f"struct({literals([budget, _solve_words_per_weight(sources, budget)])})"
        for budget in budgets
    )
    by_budget = sources.selectExpr(
        "*", f"inline(array({', '.join(budget_structs)})) AS (budget, level)"
    )
    targets = by_budget.selectExpr(
        "source", "budget", "source_size", "least(cap, weight * level) AS target"
    )
    return set_columns(
        targets, epochs="coalesce(floor(try_divide(target, source_size)), 0)"
    )


def _refine_threshold_buckets(
    doc_stats: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search's ``bucket`` to the sub-bucket where the cumulative word count reaches ``wanted``."""
    join_keys = ["source", "bucket"]
    bucketed = doc_stats.selectExpr(
        "source",
        "size",
        "draw",
        f"shiftright(draw, {shift + _BITS_PER_LEVEL}) AS bucket",
        f"shiftright(draw, {shift}) AS part",
    )
    candidates = enrich(
        bucketed.filter("size > 0"),
        searches.select(*join_keys),
        join_keys,
        "left_semi",
        null_safe=True,
    )
    histogram = aggregate(
        candidates,
        [*join_keys, "part"],
        words="sum(size)",
        low="min(draw)",
        high="max(draw)",
    )
    cumulative = set_columns(
        histogram,
        before="sum(words) OVER (PARTITION BY source, bucket ORDER BY part) - words",
    )
    boundary = enrich(cumulative, searches, join_keys, "inner", null_safe=True).filter(
        "before < wanted AND wanted <= before + words"
    )
    return boundary.selectExpr(
        "source",
        "budget",
        "part AS bucket",
        "wanted - before AS wanted",
        "CASE WHEN low = high THEN IF(2 * (wanted - before) >= words, low, low - 1) END AS threshold",
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float = 1,
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and hash ``threshold`` per ``source`` and ``budget``.

    ``doc_stats`` is the output of :func:`measure_documents`; ``weights`` has ``source`` and ``weight``.
    A budget is a multiple of the total word count, allocated to sources by weight. Each target is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed to the other sources.

    Null is treated as a regular source. Duplicate weights are summed; a source with a missing, null or
    negative weight is not sampled. The sampled word count is within half a document of the target,
    counting rows with the same id and text as one document. Empty input returns no rows.
    """
    targets = _compute_source_targets(
        doc_stats, weights, sorted(set(map(float, budgets))), float(max_epochs)
    )
    searches = targets.selectExpr(
        "source", "budget", "0L AS bucket", "target - epochs * source_size AS wanted"
    )
    searches = searches.filter("wanted > 0")
    refinements = []
    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        refinements.append(
            settle(_refine_threshold_buckets(doc_stats, searches, shift))
        )
        searches = refinements[-1].filter("threshold IS NULL").drop("threshold")
        if searches.isEmpty():
            break
    thresholds = (
        reduce(DataFrame.union, refinements)
        .filter("threshold IS NOT NULL")
        .select("source", "budget", "threshold")
    )
    return settle(
        enrich(targets, thresholds, ["source", "budget"], null_safe=True).fillna(
            {"threshold": -1}
        )
    )


def count_copies(df: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` to rows with a ``source`` and a ``draw``."""
    with_plan = enrich(
        df, plan.filter(F.col("budget") == float(budget)), ["source"], null_safe=True
    )
    copies_expr = "coalesce(epochs + int(draw <= threshold), 0) AS copies"
    return with_plan.selectExpr(*df.columns, "source_size", "target", copies_expr)


def apply_mix_plan(
    documents: DataFrame, plan: DataFrame, budget: float, seed: int = 0
) -> DataFrame:
    """Sample and replicate documents according to the plan for ``budget``, preserving all columns.

    ``seed`` must match the one passed to :func:`measure_documents`. Sources not in the plan are dropped.
    """
    with_copies = count_copies(
        pack_columns(documents, source="source", draw=_sample_hash(seed)), plan, budget
    )
    return unpack_columns(
        with_copies.selectExpr("row", "explode(array_repeat(true, int(copies)))")
    )
