"""Tests that skew-aware operators match their plain equivalents and spread hot keys across partitions."""

import itertools
import random
from collections import Counter
from dataclasses import replace

import pytest

from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import (
    HotKey,
    SaltedJoin,
    enrich,
    find_hot_keys,
    join_many_to_many,
    key_filters,
)
from rosterpost.operators.ordering import (
    collapse_periods,
    first_rows,
    number_rows,
    with_previous,
)
from rosterpost.plans.audiences import PERSONAL
from rosterpost.plans.call_lists import get_site_members
from rosterpost.plans.list_skew import measure_skew
from rosterpost.plans.lists import ListParts
from rosterpost.queries.steps.joins import work_emails_with_sites
from rosterpost.sources.exports import Tables
from tests.support import bag, make_df, physical_plan, settings, write_tables

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("left_is_larger", [True, False])
def test_salted_join_matches_plain_join_despite_inaccurate_estimates(
    spark, left_is_larger
):
    key_counts = {
        "both": (30, 20),
        "left only": (25, 0),
        "right only": (0, 9),
        "one": (1, 1),
        "cold": (2, 2),
        None: (12, 5),
    }
    left_df = make_df(
        spark,
        [(k, i // 2) for k, (n, _) in key_counts.items() for i in range(n)],
        "key string, l bigint",
    )
    right_df = make_df(
        spark,
        [(k, i // 2) for k, (_, n) in key_counts.items() for i in range(n)],
        "key string, r bigint",
    )
    lookup_df = make_df(
        spark, [("both", 1), ("left only", 2), (None, 3)], "key string, d bigint"
    )
    salted_join = SaltedJoin(
        "key",
        [HotKey(key, 7, left_is_larger) for key in key_counts if key != "cold"],
        right_df,
    )
    joined_df = salted_join.finish(
        salted_join.attach(salted_join.spread(left_df), lookup_df)
    )
    assert bag(joined_df) == bag(
        left_df.join(lookup_df, "key", "left").join(right_df, "key", "left")
    )


@pytest.mark.parametrize(
    ("key", "n_left", "n_right"),
    [(1, 100, 100), (1, 1, 5000), (1, 5000, 0), (None, 5000, 3)],
)
def test_hot_key_on_either_side_is_spread_across_partitions(
    spark, key, n_left, n_right
):
    left_df = make_df(spark, [(key, i) for i in range(n_left)], "key bigint, l bigint")
    right_df = make_df(
        spark, [(key, i) for i in range(n_right)] + [(2, 0)], "key bigint, r bigint"
    )
    key_counts_df = make_df(
        spark, [(key, n_left, n_right), (2, 0, 1)], "key bigint, a bigint, b bigint"
    )
    hot_keys = find_hot_keys(key_counts_df, rows_per_lane=100)
    assert [hot_key.value for hot_key in hot_keys] == [key]
    salted_join = SaltedJoin("key", hot_keys, right_df)
    assert (
        largest_partition_fraction(salted_join.finish(salted_join.spread(left_df)))
        < 0.33
    )


@pytest.mark.parametrize(
    ("n_homes", "n_offices", "n_sites"),
    [(3000, 1, 1), (1, 3000, 1), (1, 0, 3000), (1, 1, 60)],
)
def test_skewed_list_is_spread_across_partitions(
    spark, tmp_path, n_homes, n_offices, n_sites
):
    emails = [{"home_email": f"h{n}"} for n in range(n_homes)] + [
        {"work_email": f"w{n}"} for n in range(n_offices)
    ]
    folder = write_tables(
        tmp_path,
        member_contacts=[{"member_id": 1, "job_id": 1} | email for email in emails],
        job_sites=[{"job_id": 1, "street": str(n)} for n in range(n_sites)],
    )
    tables = Tables(spark, folder)
    skew = measure_skew(tables.contacts, tables.sites, rows_per_lane=50)
    list_df = replace(
        ListParts.unmeasured(tables, tables.codes, [PERSONAL]), skew=skew
    ).finished_list(PERSONAL)
    assert largest_partition_fraction(list_df) < 0.33


def test_enrich_from_aggregate_allows_aqe_skew_join(spark):
    df = spark.range(30_000, numPartitions=10).selectExpr(
        "IF(id % 3 = 0, id, 0) AS key", "md5(string(id)) AS text"
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    }
    with settings(spark, CLUSTER_LIKE_CONF | low_threshold_conf):
        enriched_df = enrich(df, aggregate(df, ["key"], n="count(*)"), ["key"])
        assert len(enriched_df.collect()) == 30_000
        assert "skew=true" in physical_plan(enriched_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_many_to_many_matches_plain_join(spark, how):
    key_counts = {
        "both": (30, 20),
        "left only": (25, 0),
        "long": (40, 1),
        "wide": (1, 40),
        "cold": (2, 2),
        None: (12, 5),
    }
    left_df = make_df(
        spark,
        [(k, i // 2) for k, (n, _) in key_counts.items() for i in range(n)],
        "key string, l bigint",
    )
    right_df = make_df(
        spark,
        [(k, i // 9) for k, (_, n) in key_counts.items() for i in range(n)],
        "key string, r bigint",
    )
    assert bag(
        join_many_to_many(left_df, right_df, ["key"], how, rows_per_lane=9)
    ) == bag(left_df.join(right_df, "key", how))


def test_job_with_many_members_and_sites_is_spread_across_partitions(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        member_contacts=[
            {"member_id": n, "job_id": 1, "work_email": str(n)} for n in range(3000)
        ],
        job_sites=[{"job_id": 1, "work_site_code": str(n)} for n in range(3000)],
    )
    tables = Tables(spark, folder)
    for joined_df in (
        get_site_members(tables.contacts, tables.sites, tables.positions),
        work_emails_with_sites(spark, folder),
    ):
        partition_sizes = [
            n
            for _, n in joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == 3000 * 3000 > 3 * max(partition_sizes)


@pytest.mark.parametrize("kind", ["int", "decimal(9, 2)", "string"])
def test_enrich_matches_join_keys_of_different_types(spark, kind):
    with settings(spark, CLUSTER_LIKE_CONF):
        df = spark.range(1, 2).selectExpr(f"CAST(id AS {kind}) AS key")
        enriched_df = enrich(
            df, make_df(spark, [(1, "one")], "key bigint, name string"), ["key"]
        )
        assert [row.name for row in enriched_df.collect()] == ["one"]
        assert "hashpartitioning(xxhash64" in physical_plan(enriched_df)


def test_first_rows_numbers_from_one_when_limit_exceeds_row_count(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        assert bag(first_rows(spark.range(4, numPartitions=4), ["id"], 10)) == bag(
            (n, n + 1) for n in range(4)
        )


def test_enrich_matches_null_keys_only_when_null_safe(spark):
    df = make_df(spark, [(None,), (0,)], "key bigint")
    lookup_df = make_df(spark, [(None, "none"), (0, "zero")], "key bigint, name string")
    assert bag(enrich(df, lookup_df, ["key"])) == bag([(None, None), (0, "zero")])
    assert bag(enrich(df, lookup_df, ["key"], null_safe=True)) == bag(
        [(None, "none"), (0, "zero")]
    )


def test_key_filters_match_all_rows_when_limit_is_exceeded(spark):
    df = make_df(spark, [(2, None), (1, None), (None, None)], "a bigint, b string")
    assert key_filters(df, ["a", "b"]) == {"a": "`a` IN (1, 2)", "b": "false"}
    assert key_filters(df, ["a", "b"], limit=2) == {"a": "true", "b": "true"}


def test_rows_are_numbered_across_range_partitions_with_nulls_last(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 5, rng.randrange(100)]), row_no)
        for row_no in rng.sample(range(9000), 900)
    ]
    expected = [
        (*row, n)
        for n, row in enumerate(
            sorted(rows, key=lambda row: (row[0] is None, row)), start=1
        )
    ]
    df = make_df(spark, rows, "day bigint, row_no bigint")
    with settings(spark, CLUSTER_LIKE_CONF):
        assert bag(number_rows(df, ["day", "row_no"], "n")) == bag(expected)
        assert bag(first_rows(df, ["day", "row_no"], 7)) == bag(expected[:7])


@pytest.fixture
def timeline() -> list[tuple]:
    """Return sorted (key, time, value) rows with long runs of equal values that cross time bucket boundaries."""
    rng = random.Random(2)
    key_counts = {1: 700, 2: 30, 3: 1}
    values = ["a", "a", "a", "a", None, None, "b"]
    return sorted(
        (key, time, rng.choice(values))
        for key, n in key_counts.items()
        for time in rng.sample(range(1000), n)
    )


@pytest.mark.parametrize(
    "spans", [[], ["time"], ["time DIV 7"], ["time DIV 100", "time DIV 5"]]
)
def test_with_previous_is_independent_of_time_bucketing(spark, timeline, spans):
    df = make_df(spark, timeline, "key bigint, time bigint, text string")
    lagged_rows = [(None,), *timeline]
    expected = [
        (*row, prev_row[1:] if prev_row[0] == row[0] else None)
        for prev_row, row in zip(lagged_rows, timeline)
    ]
    assert bag(with_previous(df, "key", ["time"], ["time", "text"], spans)) == bag(
        expected
    )


@pytest.mark.parametrize("span", ["time", "time DIV 4", "time DIV 60", "time DIV 5000"])
def test_collapse_periods_is_independent_of_time_bucketing(spark, timeline, span):
    runs = [
        list(run)
        for _, run in itertools.groupby(timeline, key=lambda row: (row[0], row[2]))
    ]
    expected = []
    for run, next_run in itertools.zip_longest(runs, runs[1:]):
        key, start, value = run[0]
        end = next_run[0][1] if next_run and next_run[0][0] == key else None
        expected.append((key, start, end, value, len(run)))
    df = make_df(spark, timeline, "key bigint, time bigint, text string")
    assert bag(collapse_periods(df, "key", "time", ["text"], span)) == bag(expected)
