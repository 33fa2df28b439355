"""Tests that partitioning a list by local shuffles only the rows that benefit from it. All data is synthetic."""

import re

import pytest

from rosterpost.plans import publishing
from rosterpost.plans.audiences import PERSONAL
from rosterpost.sources.exports import Tables
from rosterpost.workspace import with_settings
from tests.support import bag, read_csv_folder, settings

N_TASKS = 4


@pytest.mark.parametrize(("large", "small"), [("7", "none"), ("none", "7")])
def test_large_local_writes_one_file_per_task_and_small_local_is_compacted(
    spark, awkward, tmp_path, large, small
):
    overrides = {
        "member_id": "id",
        "local_code": f"IF(id % 100 = 0, '{small}', '{large}')",
    }
    exprs = (
        f"try_cast({overrides.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in PERSONAL.types.items()
    )
    list_df = (
        spark.range(8_000, numPartitions=N_TASKS)
        .selectExpr("id DIV 2 AS id")
        .selectExpr(*exprs)
    )
    header_map = Tables(spark, awkward).header_map
    output_path = tmp_path / "list"

    publishing.write_list(
        list_df, PERSONAL, header_map, str(output_path), by_local=True
    )

    for local_code, n_files, n_rows in [(large, N_TASKS, 7_920), (small, 1, 80)]:
        folder = output_path / f"for_local={local_code}"
        header, records = read_csv_folder(folder)
        assert len(list(folder.glob("*.csv"))) == n_files
        assert [record[header.index("local_code")] or "none" for record in records] == [
            local_code
        ] * n_rows
    written_df = publishing.read_list(spark, PERSONAL, header_map, str(output_path))
    assert bag(written_df.select(*overrides)) == bag(list_df.select(*overrides))


def make_list_df(spark, n_rows: int, local_code_expr: str):
    overrides = {"member_id": "id", "local_code": local_code_expr}
    exprs = (
        f"CAST({overrides.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in PERSONAL.types.items()
    )
    return spark.range(n_rows, numPartitions=N_TASKS).selectExpr(*exprs)


def explain_write(df, path: str, partition_by: list[str]) -> str:
    spark = df.sparkSession
    df.createOrReplaceTempView("rows_to_write")
    df.limit(0).write.saveAsTable(
        "written_rows", "csv", partitionBy=partition_by, path=path
    )
    try:
        return (
            spark.sql("EXPLAIN INSERT INTO written_rows SELECT * FROM rows_to_write")
            .first()
            .plan
        )
    finally:
        spark.sql("DROP TABLE written_rows")
        spark.catalog.dropTempView("rows_to_write")


@pytest.mark.parametrize("n_locals", [2, 20])
def test_large_locals_are_not_shuffled_sorted_or_recomputed(
    spark, awkward, tmp_path, monkeypatch, n_locals
):
    plans = []
    list_df = make_list_df(spark, 20_000, f"id % {n_locals}")
    monkeypatch.setattr(
        publishing,
        "write_csv",
        lambda *args, **kwargs: plans.append(explain_write(*args, **kwargs)),
    )

    publishing.write_list(
        list_df,
        PERSONAL,
        Tables(spark, awkward).header_map,
        str(tmp_path / "list"),
        by_local=True,
    )

    assert [re.findall(r"\b(Exchange|Sort|Range) ", plan) for plan in plans] == [
        ["Range"]
    ]


@pytest.mark.parametrize("n_others", [1, 10])
def test_locals_over_open_file_limit_are_compacted_without_data_loss(
    spark, awkward, tmp_path, monkeypatch, n_others
):
    monkeypatch.setattr(publishing, "_MAX_OPEN_FILES", 2)
    list_df = make_list_df(
        spark, 60_000, f"IF(id % 5 = 0, 2 + id DIV 5 % {n_others}, id % 2)"
    )
    header_map = Tables(spark, awkward).header_map
    output_path = tmp_path / "list"

    publishing.write_list(
        list_df, PERSONAL, header_map, str(output_path), by_local=True
    )

    for local_code, (n_files, n_rows) in enumerate(
        [(N_TASKS, 24_000)] * 2 + [(1, 12_000 // n_others)] * n_others
    ):
        folder = output_path / f"for_local={local_code}"
        header, records = read_csv_folder(folder)
        assert len(list(folder.glob("*.csv"))) == n_files
        assert [record[header.index("local_code")] for record in records] == [
            str(local_code)
        ] * n_rows
    written_df = publishing.read_list(spark, PERSONAL, header_map, str(output_path))
    assert bag(written_df.select("member_id", "local_code")) == bag(
        list_df.select("member_id", "local_code")
    )


def test_with_settings_inherits_session_conf_without_mutating_it(spark):
    override_key = "spark.sql.maxConcurrentOutputFileWriters"
    inherited_conf = {"spark.sql.shuffle.partitions": "3", "made.up": "x"}
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        spark.conf.set("made.up", "x")
        original_conf = spark.conf.getAll
        df = with_settings(spark.range(5), {override_key: "9"})
        assert spark.conf.getAll == original_conf
        spark.conf.unset("made.up")
    assert (
        df.sparkSession.conf.getAll.items()
        >= {override_key: "9", **inherited_conf}.items()
    )
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'rosterpost*'").isEmpty()
    assert bag(df) == bag(spark.range(5))
