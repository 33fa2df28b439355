"""Tests that bucketed tables avoid shuffles without changing results. All member data is synthetic."""

import re
from functools import partial

import pytest

from rosterpost.operators import buckets
from rosterpost.operators.buckets import (
    MAX_BUCKETS,
    ROWS_PER_BUCKET,
    count_buckets,
    split_hot_keys,
    store_by,
)
from rosterpost.plans import list_tables
from rosterpost.plans.audiences import AUDIENCES, PERSONAL
from rosterpost.plans.list_skew import measure_skew
from rosterpost.plans.lists import ListParts
from rosterpost.plans.runs import publish_runs
from rosterpost.sources.exports import Tables
from rosterpost.sources.input_files import find_input_paths
from tests.support import bag, run_named_sql, physical_plan, settings, write_tables


def count_rows_per_partition(df) -> list[int]:
    return [
        n
        for _, n in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def test_bucket_count_scales_with_rows_and_falls_back_to_shuffle_above_limit(spark):
    max_rows = MAX_BUCKETS * ROWS_PER_BUCKET
    assert count_buckets(spark, 0) == 1
    assert all(
        n / ROWS_PER_BUCKET <= count_buckets(spark, n) <= MAX_BUCKETS
        for n in (10**5, 10**7, max_rows)
    )
    assert count_buckets(spark, max_rows + 1) is None


def test_overpartitioned_input_does_not_inflate_bucket_file_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    coalesced_df = buckets.coalesce_scan(
        spark.range(10_000, numPartitions=10 * n_cores), 2
    )
    bucketed_df = store_by(coalesced_df, "id", 2).rows
    assert bucketed_df.count() == 10_000 and len(bucketed_df.inputFiles()) == 2 * max(
        n_cores, 2
    )


@pytest.mark.parametrize(("crowded", "rare"), [("-1", "NULL"), ("NULL", "-1")])
def test_hot_key_is_isolated_and_read_by_multiple_tasks(spark, crowded, rare):
    key_expr = f"CASE WHEN id = 0 THEN {rare} WHEN id % 10 = 0 THEN id ELSE {crowded} END AS key"
    tables_before = spark.catalog.listTables()
    non_skewed, skewed = split_hot_keys(
        [store_by(spark.range(200_000, numPartitions=4).selectExpr(key_expr), "key", 4)]
    )
    assert spark.catalog.listTables() == tables_before
    assert non_skewed.tables[0].count() == 20_000
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert count_rows_per_partition(skewed.tables[0]) == [45_000] * 4


@pytest.mark.parametrize("n_buckets", [3, None])
def test_lists_with_hot_keys_match_sql_with_or_without_bucketing(
    spark, awkward, monkeypatch, n_buckets
):
    monkeypatch.setattr(buckets, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(buckets, "ROWS_PER_LANE", 4)
    monkeypatch.setattr(
        list_tables, "measure_skew", partial(measure_skew, rows_per_lane=9)
    )
    monkeypatch.setattr(list_tables, "count_buckets", lambda *_: n_buckets)
    tables = Tables(spark, awkward)
    parts = ListParts.prepare(tables, tables.codes, AUDIENCES)
    assert [split.placed_owners[PERSONAL].isEmpty() for split in parts.shares] == [
        False,
        False,
    ]
    for audience in AUDIENCES:
        assert bag(parts.finished_list(audience)) == bag(
            run_named_sql(awkward, f"{audience.name}_list")
        )


def test_member_with_high_join_fanout_is_spread_across_partitions(spark, tmp_path):
    contacts = [
        {"member_id": 1, "home_email": f"h{n}", "work_email": f"w{n}"}
        for n in range(2000)
    ]
    tables = Tables(spark, write_tables(tmp_path, member_contacts=contacts))
    partition_sizes = count_rows_per_partition(
        ListParts.prepare(tables, tables.codes, [PERSONAL]).finished_list(PERSONAL)
    )
    assert sum(partition_sizes) == 2000 * 2000 > 3 * max(partition_sizes)


def test_release_comparison_avoids_shuffle_on_email(spark, awkward, tmp_path):
    report = publish_runs(
        spark, {1: find_input_paths(spark, awkward, "parquet")}, str(tmp_path)
    )
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*email", physical_plan(report)
    )
    emails = [row["email"] for row in run_named_sql(awkward, "work_list")]
    counts = report.filter("output = 'work'").select("n_rows", "n_emails", "n_gone")
    assert bag(counts) == bag([(len(emails), len(set(emails)), 0)])
