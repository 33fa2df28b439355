"""Small synthetic corpora and reference implementations for testing the operators."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "draw",
    "place",
    "part",
    "file",
    "match",
    "found",
    "strength",
    "copies",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0",
    "É ß İ 中文\u00a0𐐨 …",
    "w" * 70_000,
    "la " * 30_000,
]
MULTI_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SYLLABLES = ["ka", "lo", "mi", "né", "pu", "ra", "si", "to", "ve", "zu", "ban", "dor"]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("own").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def drop_conflicting_columns(df: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns are unchanged and return the collected rows without them."""
    rows = df.collect()
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)
    return [
        tuple(
            value
            for name, value in zip(df.columns, row)
            if name not in CONFLICTING_COLUMNS
        )
        for row in rows
    ]


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
