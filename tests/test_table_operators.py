"""Tests for the column, cleaning, grouping and lookup operators."""

import pytest
from pyspark.errors import SparkRuntimeException

from rosterpost.operators import clean, columns, grouping, rules
from rosterpost.operators.lookup import CodeMaps, RepeatedKeyError
from rosterpost.operators.profile import profile_fill
from tests.support import SCHEMAS, bag, make_df, physical_plan, settings


def test_reports_all_missing_columns(spark):
    df = make_df(spark, [], "a string, b string")
    for operator in (
        columns.require_columns,
        columns.keep_columns,
        columns.drop_columns,
    ):
        with pytest.raises(columns.MissingColumnsError) as exc_info:
            operator(df, ["z", "a", "y"])
        assert exc_info.value.missing == {"the table": ["y", "z"]}


def test_renames_do_not_chain_and_column_names_are_literal(spark):
    df = make_df(spark, [(1, 2, 3)], "a bigint, b bigint, c bigint")
    renamed_df = columns.trim_headers(
        columns.rename_columns(df, {"a": "b", "b": " Roll No.\t"})
    )
    assert renamed_df.columns == ["b", "Roll No.", "c"]
    assert bag(columns.keep_columns(renamed_df, ["Roll No.", "b"])) == bag([(2, 1)])


def test_enforce_types_rejects_invalid_values_without_ansi_mode(spark):
    types = {"id": "bigint", "zip": "string", "absent": "bigint"}
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        valid_df = make_df(spark, [("007", 501), (None, None)], "id string, zip bigint")
        assert bag(columns.enforce_types(valid_df, types)) == bag(
            [(7, "501"), (None, None)]
        )
        with pytest.raises(SparkRuntimeException, match="id is not an integer: 12.0"):
            columns.enforce_types(
                make_df(spark, [("12.0",)], "id string"), types
            ).collect()


def test_cleaning_skips_missing_columns(spark):
    df = make_df(spark, [("2001000100",)], "phone string")
    assert bag(clean.normalize_phones(df, ["phone", "fax"])) == bag([("12001000100",)])
    assert bag(clean.fill_defaults(df, ["fax"], "N")) == bag(df)


def test_flags_are_encoded_and_decoded(spark):
    encoded_df = clean.encode_flags(
        make_df(spark, [(1, True), (2, False), (3, None)], "id bigint, f boolean"),
        ["f"],
    )
    assert bag(encoded_df) == bag([(1, "Y"), (2, None), (3, None)])
    assert bag(clean.decode_flags(encoded_df, ["f"])) == bag(
        [(1, True), (2, False), (3, False)]
    )


def test_unknown_flag_is_neither_true_nor_false(spark):
    df = make_df(
        spark,
        [(1, " true"), (2, "False"), (3, "N"), (4, None)],
        "id bigint, flag string",
    )
    assert {row.id for row in rules.keep_unless_false(df, "flag").collect()} == {
        1,
        3,
        4,
    }
    assert {row.id for row in rules.keep_if_true(df, "flag").collect()} == {1}
    assert {
        row.id for row in rules.suppress_by_consent(df, {"flag": ["id"]}).collect()
    } == {1, None, 3, 4}


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_deduplication_keeps_whole_rows_regardless_of_partitioning(spark, n_partitions):
    rows = [
        ("k", None, 9, "undated"),
        ("k", 5, 1, "older row"),
        ("k", 5, 2, None),
        (None, None, 3, "no key"),
    ]
    df = make_df(
        spark, rows, "key string, day bigint, row_no bigint, note string"
    ).repartition(n_partitions)
    latest_df = grouping.keep_latest(df, ["key"], ["day", "row_no"], n="count(*)")
    assert bag(latest_df) == bag([("k", 5, 2, None, 3), (None, None, 3, "no key", 1)])
    assert bag(grouping.keep_first(df, ["key"], ["row_no"]).select("note")) == bag(
        [("older row",), ("no key",)]
    )


@pytest.mark.parametrize("max_broadcast", [1, 100])
def test_lookups_match_exactly_and_broadcast_only_within_threshold(
    spark, max_broadcast
):
    entries = [("unit", "7", "K1"), ("unit", "07", "K2"), ("other", "x", "K3")]
    code_maps = CodeMaps(make_df(spark, entries, SCHEMAS["code_maps"]), max_broadcast)
    df = make_df(
        spark, enumerate(["7", "07", " 7", "x", None]), "id bigint, unit string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recoded_df = code_maps.recode(df, "unit", "unit")
        assert bag(recoded_df) == bag(enumerate(["K1", "K2", None, None, None]))
        assert ("BroadcastHashJoin" in physical_plan(recoded_df)) == (
            max_broadcast >= len(entries)
        )


@pytest.mark.parametrize("max_broadcast", [1, 100])
def test_duplicate_lookup_key_is_rejected(spark, max_broadcast):
    entries = [("unit", "7", "K1"), ("unit", "7", "K2"), ("other", "7", "K3")]
    with pytest.raises(RepeatedKeyError, match=r"\[\('unit', '7'\)\]"):
        CodeMaps(make_df(spark, entries, SCHEMAS["code_maps"]), max_broadcast)


def test_profile_fill_applies_row_weights(spark):
    df = make_df(spark, [("x", 2), ("", 1), (None, 5)], "name string, copies bigint")
    assert bag(profile_fill(df, weight="copies")) == bag(
        [("name", "string", 8, 5, 1, 2, 0.25)]
    )


def test_flag_values_requires_exact_match(spark):
    df = make_df(spark, [("Chair",), ("Clerk",), ("chair",), (None,)], "title string")
    flagged_df = rules.flag_values(
        df, "title", {"leads": ["Chair"], "serves": ["Chair", "Clerk"], "never": []}
    )
    expected = [
        ("Chair", True, True),
        ("Clerk", False, True),
        ("chair", False, False),
        (None, False, False),
    ]
    assert bag(flagged_df) == bag((*row, False) for row in expected)


def test_unpivot_slots_emits_one_row_per_non_null_value(spark):
    df = make_df(
        spark,
        [(1, "x", "y"), (2, None, "z"), (3, None, None)],
        "id bigint, a string, b string",
    )
    assert bag(grouping.unpivot_slots(df, ["id"], ["a", "b"], "value")) == bag(
        [(1, 0, "x"), (1, 1, "y"), (2, 1, "z")]
    )
    assert bag(grouping.unpivot_slots(df, ["id"], ["a"], "value")) == bag([(1, 0, "x")])


def test_rollup_flags_aggregates_by_non_null_key(spark):
    rows = [(1, True, False), (1, False, True), (2, False, False), (None, True, True)]
    rollup_df = grouping.rollup_flags(
        make_df(spark, rows, "id bigint, a boolean, b boolean"), "id", ["a", "b"]
    )
    assert bag(rollup_df) == bag([(1, True, True), (2, False, False)])
