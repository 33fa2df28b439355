"""Tests for the final mailing lists, their review samples and their output files."""

import csv
import io
import random
import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from rosterpost.functions.csv_text import BYTE_ORDER_MARK
from rosterpost.operators.sampling import sample_exact, sample_left_join
from rosterpost.plans.audiences import AUDIENCES, EMAIL_COLUMNS, PERSONAL, WORK
from rosterpost.plans.list_skew import measure_skew
from rosterpost.plans.lists import ListParts
from rosterpost.queries import lists
from rosterpost.sources.csv_files import clean_headers
from rosterpost.sources.exports import Tables
from rosterpost.sources.layouts import EXPORTS
from rosterpost.sources.releases import Releases
from tests.support import (
    bag,
    run_named_sql,
    make_df,
    read_csv_folder,
    read_tables,
    settings,
    write_tables,
)


@pytest.fixture(scope="module")
def rearranged(awkward, tmp_path_factory) -> str:
    """Write a copy of the `awkward` dataset with reordered rows and uppercased emails, and return its path."""
    tables = read_tables(awkward)
    for rows in tables.values():
        random.Random(0).shuffle(rows)
        for row in rows:
            row.update(
                {
                    name: row[name].upper()
                    for name in EMAIL_COLUMNS
                    if "@" in (row.get(name) or "")
                }
            )
    return write_tables(tmp_path_factory.mktemp("rearranged"), **tables)


@pytest.mark.parametrize("audience", AUDIENCES, ids=lambda audience: audience.name)
def test_salting_hot_keys_does_not_change_lists(spark, awkward, rearranged, audience):
    tables = Tables(spark, rearranged)
    skew = measure_skew(tables.contacts, tables.sites, rows_per_lane=3)
    assert {9999, None} <= {member.value for member in skew.members}
    assert {job.left_is_larger for job in skew.jobs} == {True, False}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        list_df = replace(
            ListParts.unmeasured(tables, tables.codes, [audience]), skew=skew
        ).finished_list(audience)
        assert bag(list_df) == bag(run_named_sql(awkward, f"{audience.name}_list"))


def test_list_is_written_with_audience_header_mapping(spark, awkward, tmp_path):
    lists.personal_list(spark, awkward, str(tmp_path))
    header, records = read_csv_folder(Releases(spark, str(tmp_path)).current())
    assert {
        column: alias
        for column, alias in zip(PERSONAL.columns, header)
        if column != alias
    } == {
        "member_id": "Roll No.",
        "email": "Private Mail",
        "other_email": "Office, Mail",
        "city": "home_city",
        "work_city": "city",
    }
    expected = run_named_sql(awkward, "personal_list")
    assert bag(records) == bag(
        ["" if value is None else str(value) for value in row.values()]
        for row in expected
    )


def test_headers_allow_special_characters_and_case_only_differences(
    spark, awkward, tmp_path
):
    headers = {
        "zip": "CITY",
        "state": "city",
        "street": 'Say "`x`"',
        "first_name": " padded ",
    }
    header_map = [
        (column, header, column, header) for column, header in headers.items()
    ]
    folder = write_tables(
        tmp_path / "tables", **read_tables(awkward) | {"header_map": header_map}
    )
    assert bag(lists.work_list(spark, folder, str(tmp_path / "out"))) == bag(
        run_named_sql(awkward, "work_list")
    )
    header, _ = read_csv_folder(Releases(spark, str(tmp_path / "out")).current())
    assert header == [headers.get(column, column) for column in WORK.columns]
    assert bag(lists.lists_by_local(spark, folder)) == bag(
        run_named_sql(awkward, "lists_by_local")
    )


def test_output_is_partitioned_by_local_and_rerun_drops_stale_partitions(
    spark, awkward, tmp_path
):
    tables = read_tables(awkward)
    tables["member_jobs"] = [
        job for job in tables["member_jobs"] if job["local_code"] != 3
    ]
    for source in (awkward, write_tables(tmp_path / "next", **tables)):
        lists.lists_by_local(spark, source, str(tmp_path / "out"))
    for audience in AUDIENCES:
        folders = sorted(
            Path(Releases(spark, str(tmp_path / "out")).current(), audience.name).glob(
                "for_local=*"
            )
        )
        assert [folder.name for folder in folders] == [
            "for_local=1",
            "for_local=2",
            "for_local=none",
        ]
        for folder, local_code in zip(folders, ["1", "2", ""]):
            header, records = read_csv_folder(folder)
            assert len(header) == 34 and {
                record[header.index("local_code")] for record in records
            } == {local_code}


def test_review_sample_is_deterministic_subset_of_list(spark, awkward, rearranged):
    population = bag(run_named_sql(awkward, "personal_list"))
    sample = bag(lists.review_sample(spark, awkward))
    assert sample.total() == 100 and sample <= population
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert bag(lists.review_sample(spark, rearranged)) == sample
    assert bag(lists.review_sample(spark, awkward, seed=2)) != sample
    assert (
        bag(lists.review_sample(spark, awkward, n=population.total() + 1)) == population
    )


def test_sample_exact_is_approximately_uniform(spark):
    df = make_df(
        spark,
        [(None, n) for n in range(10)] + [(n, None) for n in range(10)],
        "a bigint, b bigint",
    )
    samples = [sample_exact(df, 10, ["a", "b"], seed).collect() for seed in range(40)]
    selection_counts = Counter(row for sample in samples for row in sample)
    assert len(selection_counts) == 20 and all(
        9 <= n <= 31 for n in selection_counts.values()
    )
    assert any(sum(row.a is None for row in sample) != 5 for sample in samples)


def test_sample_left_join_is_uniform_with_skewed_keys(spark):
    key_counts = [(1, 0)] * 2000 + [(2, 5)] * 200 + [(50, 40)]
    left_df = make_df(
        spark,
        [(key, i) for key, (n, _) in enumerate(key_counts) for i in range(n)],
        "key bigint, l bigint",
    )
    left_df = left_df.union(
        make_df(spark, [(None, i) for i in range(2000)], "key bigint, l bigint")
    )
    right_df = make_df(
        spark,
        [(key, i) for key, (_, n) in enumerate(key_counts) for i in range(n)],
        "key bigint, r bigint",
    )
    population = bag(left_df.join(right_df, "key", "left"))
    counts_by_cardinality = Counter()
    for seed in range(4):
        sample = bag(
            sample_left_join(left_df, right_df, "key", 500, (["l"], ["r"]), seed)
        )
        assert sample.total() == 500 and sample <= population
        assert len({row[1] for row in sample if row[0] == len(key_counts) - 1}) > 35
        counts_by_cardinality.update(
            None if key is None else key_counts[key] for key, _, _ in sample
        )
    assert len(counts_by_cardinality) == 4 and all(
        440 <= n <= 560 for n in counts_by_cardinality.values()
    )


def test_review_sample_avoids_materializing_billions_of_joined_rows(spark, tmp_path):
    contacts = [
        {"member_id": 1, "home_email": f"h{n}", "work_email": f"w{n}"}
        for n in range(50_000)
    ]
    rows = lists.review_sample(
        spark, write_tables(tmp_path, member_contacts=contacts)
    ).collect()
    assert len(rows) == 100 and all(
        len({row[column] for row in rows}) > 95 for column in ("email", "other_email")
    )


def test_stratified_sample_covers_every_local(spark, awkward, rearranged):
    local_by_email = {
        job["email"]: job["local_code"]
        for job in run_named_sql(awkward, "personal_jobs")
    }
    member_by_email = {
        row["email"]: row["member_id"]
        for row in run_named_sql(awkward, "personal_contacts")
    }
    local_sizes = Counter(map(local_by_email.get, member_by_email))
    rows = lists.review_sample_by_local(spark, awkward).collect()
    expected = [
        (local_code, i + 1, n)
        for local_code, n in local_sizes.items()
        for i in range(min(n, 5))
    ]
    assert bag(row[:3] for row in rows) == bag(expected)
    assert len({row.email for row in rows}) == len(rows)
    assert all(
        (local_by_email.get(row.email), member_by_email[row.email])
        == (row.local_code, row.member_id)
        for row in rows
    )
    assert bag(lists.review_sample_by_local(spark, rearranged)) == bag(rows)
    assert bag(lists.review_sample_by_local(spark, awkward, seed=2)) != bag(rows)


def reference_load_exports(folder: str) -> dict[str, list[dict]]:
    """Read the tables, replacing each export with the valid records parsed from its delivered files."""
    tables = read_tables(folder) | {layout.name: [] for layout in EXPORTS}
    accepted_ids = {
        file["file_id"]
        for file in run_named_sql(folder, "export_file_check")
        if file["status"] == "ok"
    }
    quarantined_keys = {
        (record["file_id"], record["record_no"])
        for record in run_named_sql(folder, "export_quarantine")
    }
    for file in sorted(tables["export_files"], key=lambda file: file["file_id"]):
        if file["file_id"] not in accepted_ids:
            continue
        (layout,) = (layout for layout in EXPORTS if layout.name == file["export_name"])
        lines = io.StringIO(file["content"].removeprefix(BYTE_ORDER_MARK), newline="")
        header, *records = filter(None, csv.reader(lines))
        for record_no, record in enumerate(records, start=1):
            if (file["file_id"], record_no) in quarantined_keys:
                continue
            raw_values = dict(zip(clean_headers(header), record))
            row = {
                field.name: raw_values.get(field.header, "") for field in layout.fields
            }
            for name in (
                field.name for field in layout.fields if field.kind == "bigint"
            ):
                row[name] = (
                    int(row[name])
                    if re.fullmatch(r"\s*[+-]?\d+\s*", row[name])
                    else None
                )
            tables[layout.name].append(row)
    return tables


def test_lists_from_export_files_match_reference_loader(spark, folder, tmp_path):
    reference_folder = write_tables(
        tmp_path / "loaded", **reference_load_exports(folder)
    )
    lists_df = lists.lists_from_export_files(spark, folder, str(tmp_path / "out"))
    assert bag(lists_df) == bag(run_named_sql(reference_folder, "both_lists"))

    release = Releases(spark, str(tmp_path / "out")).current()
    rejected = [
        list(file.values())[:4]
        for file in run_named_sql(folder, "export_file_check")
        if file["status"] != "ok"
    ]
    assert bag(spark.read.parquet(f"{release}/rejected")) == bag(rejected)
    quarantine_df = spark.read.parquet(f"{release}/records").filter(
        "`table` = 'quarantine' AND record IS NOT NULL"
    )
    errors_df = quarantine_df.select(
        "file_id", "record_no", "export_name", "reason", "header", "bad_value"
    )
    assert bag(errors_df) == bag(run_named_sql(folder, "export_quarantine"))
