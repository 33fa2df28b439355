"""Tests for shard assignment, using a global cumulative sum as the reference."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rosterpost.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    MULTI_TASK_SETTINGS,
    table,
    with_conflicting_columns,
    drop_conflicting_columns,
)
from tests.support import bag, physical_plan, settings


def reference_shard_assignments(rows: list[tuple], n_shards: int) -> list[tuple]:
    sizes = [len((text or "").encode()) + 1 for _, text in rows]
    assignments = []
    offset = 0
    rows_per_shard = Counter()
    for row, size in zip(rows, sizes):
        shard = (2 * offset + size) * n_shards // (2 * sum(sizes))
        assignments.append((*row, shard, rows_per_shard[shard], offset))
        rows_per_shard[shard] += 1
        offset += size
    return assignments


@pytest.mark.parametrize(
    ("n_shards", "n_partitions"), [(1, 3), (8, 3), (8, 17), (5000, 5)]
)
def test_shards_match_reference_regardless_of_partitioning(
    spark, n_shards, n_partitions
):
    rng = random.Random(1)
    rows = (
        [(n, rng.choice([None, "", "é" * rng.randrange(90)])) for n in range(600)]
        + [(600, "same")] * 400
        + [(None, "x")]
    )
    documents = with_conflicting_columns(
        table(spark, rng.sample(rows, len(rows))), "shard"
    )
    with settings(
        spark, MULTI_TASK_SETTINGS | {"spark.sql.shuffle.partitions": str(n_partitions)}
    ):
        assert bag(drop_conflicting_columns(assign_shards(documents, n_shards))) == bag(
            reference_shard_assignments(rows, n_shards)
        )


def test_disabling_offsets_avoids_extra_shuffle(spark):
    rows = [(n, "x" * (n % 17)) for n in range(300)]
    with settings(spark, MULTI_TASK_SETTINGS):
        sharded = assign_shards(table(spark, rows[::-1]), 5, offsets=False)
        assert "hashpartitioning" not in physical_plan(
            sharded
        ) and "Window" not in physical_plan(sharded)
        assert bag(sharded) == bag(
            row[:-1] for row in reference_shard_assignments(rows, 5)
        )


def test_oversized_row_is_not_split_across_shards(spark):
    rows = [(1, "a"), (2, "b" * 1_000_000), (3, "c")]
    assert bag(
        assign_shards(table(spark, rows), 5).select("doc_id", "shard", "slot")
    ) == bag([(1, 0, 0), (2, 2, 0), (3, 4, 0)])


def test_written_shards_read_back_in_order(spark, tmp_path):
    with settings(spark, MULTI_TASK_SETTINGS):
        write_shards(
            assign_shards(
                table(spark, ((n * 37 % 500, "text") for n in range(500))), 3
            ),
            str(tmp_path / "out"),
        )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(500))
