"""Tests that a missing input column fails the job instead of being read as null. All member data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterpost.operators.columns import MissingColumnsError
from rosterpost.queries import lists, prepared
from rosterpost.sources.exports import Tables
from rosterpost.sources.layouts import CONTACTS, ENROLMENTS
from rosterpost.streaming.export_feeds import ExportFeed, catch_up_feeds
from rosterpost.streaming.jobs import Feeds
from rosterpost.streaming.tables import personal_contacts
from tests.support import SCHEMAS, make_arrow_table, bag, write_tables

OPTED_OUT = {"member_id": 1, "home_email": "a@example.org", "email_allowed": "FALSE"}


def write_part(
    folder: Path,
    table_name: str,
    part: int,
    rows: list,
    missing_columns: tuple[str, ...] = (),
) -> None:
    table = make_arrow_table(rows, SCHEMAS[table_name]).drop_columns(
        list(missing_columns)
    )
    (folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.select(table.column_names[:: -1 if part % 2 else 1]),
        folder / f"{table_name}.parquet" / f"part {part}",
    )


@pytest.mark.parametrize(
    "query",
    [lists.personal_list, lists.work_list, lists.review_sample, lists.lists_by_local],
)
def test_reports_missing_columns_of_all_tables_and_writes_no_output(
    spark, tmp_path, query
):
    folder = write_tables(tmp_path / "tables", member_contacts=[OPTED_OUT])
    for table_name, missing_columns in (
        ("member_contacts", ["email_allowed", "cell_phone"]),
        ("member_addresses", ["zip"]),
    ):
        path = f"{folder}/{table_name}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(missing_columns), path)
    with pytest.raises(MissingColumnsError) as exc_info:
        query(spark, folder, str(tmp_path / "out"))
    assert exc_info.value.missing == {
        "member_contacts": ["cell_phone", "email_allowed"],
        "member_addresses": ["zip"],
    }
    assert not (tmp_path / "out").exists()


def test_detects_columns_missing_from_only_some_files(spark, tmp_path):
    for part, missing_columns in enumerate(
        [(), ("email_allowed",), (), ("job_id",), ("row_no",)]
    ):
        write_part(tmp_path, "member_contacts", part, [OPTED_OUT], missing_columns)
        write_part(
            tmp_path,
            "match_reviews",
            part,
            [(part, 1, 2, True)],
            ("same_person",) if part == 2 else (),
        )
    with pytest.raises(MissingColumnsError) as exc_info:
        prepared.personal_contacts(spark, str(tmp_path))
    assert exc_info.value.missing == {
        "member_contacts": ["email_allowed", "job_id", "row_no"]
    }
    with pytest.raises(MissingColumnsError, match="same_person"):
        Tables(spark, str(tmp_path)).reviews.count()


def test_accepts_all_null_columns_and_any_column_order(spark, tmp_path):
    for part in range(3):
        write_part(tmp_path, "member_contacts", part, [{"member_id": part}])
        write_part(tmp_path, "match_reviews", part, [(part, 1, 2, None)])
    tables = Tables(spark, str(tmp_path))
    assert bag(tables.contacts.select("member_id", "email_allowed")) == bag(
        (part, None) for part in range(3)
    )
    assert tables.reviews.filter("same_person IS NULL").count() == 3


def test_stream_fails_on_new_file_missing_consent_column(spark, tmp_path):
    def create_job():
        return personal_contacts(
            Feeds(spark, str(tmp_path)).contacts, str(tmp_path / "state")
        )

    write_part(tmp_path, "member_contacts", 0, [{"home_email": "b@example.org"}])
    create_job().catch_up()
    write_part(
        tmp_path, "member_contacts", 1, [OPTED_OUT], ("email_allowed", "work_email")
    )
    with pytest.raises(
        StreamingQueryException,
        match=r"member_contacts lacks \[email_allowed, work_email\]",
    ):
        create_job().catch_up()
    assert bag(create_job().read().select("email")) == bag([("b@example.org",)])


@pytest.mark.parametrize(
    "late_rows", [[OPTED_OUT], []], ids=["with rows", "without rows"]
)
def test_feed_stays_stopped_until_file_is_fixed_without_blocking_other_feeds(
    spark, tmp_path, late_rows
):
    def restart_feeds() -> list:
        sources = Feeds(spark, str(tmp_path))
        feeds = [
            ExportFeed(sources, layout, str(tmp_path / "state" / layout.name))
            for layout in (CONTACTS, ENROLMENTS)
        ]
        return sorted(map(tuple, catch_up_feeds(spark, feeds).collect()))

    write_part(tmp_path, "member_contacts", 0, [OPTED_OUT] * 2)
    write_part(tmp_path, "member_enrolments", 0, [(None, None)])
    assert restart_feeds() == [
        ("member_contacts", False, [], 2),
        ("member_enrolments", False, [], 1),
    ]

    write_part(
        tmp_path, "member_contacts", 1, late_rows, ("email_allowed", "cell_phone")
    )
    write_part(tmp_path, "member_enrolments", 1, [(1, "TRUE")])
    expected_statuses = [
        ("member_contacts", True, ["cell_phone", "email_allowed"], 2),
        ("member_enrolments", False, [], 2),
    ]
    assert restart_feeds() == restart_feeds() == expected_statuses

    write_part(tmp_path, "member_contacts", 1, late_rows)
    assert restart_feeds() == [
        ("member_contacts", False, [], 2 + len(late_rows)),
        ("member_enrolments", False, [], 2),
    ]
