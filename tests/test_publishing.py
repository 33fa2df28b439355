"""End-to-end tests from CSV exports to CSV lists, with hand-computed expected results. All personal data is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rosterpost.functions.csv_text import BYTE_ORDER_MARK
from rosterpost.operators.columns import MissingColumnsError
from rosterpost.operators.lookup import RepeatedKeyError
from rosterpost.plans.runs import publish_runs
from rosterpost.queries.lists import publish_from_csv
from rosterpost.sources import layouts
from rosterpost.sources.csv_files import TruncatedFileError
from rosterpost.sources.input_files import find_input_paths
from rosterpost.sources.releases import Releases
from tests.support import bag, to_csv_text, read_csv_folder, write_tables

CUSTOM_HEADERS = {"program_active": "Giver"}


def make_export_records(layout: layouts.Layout, *rows: dict) -> list[list]:
    return [
        layout.with_headers(CUSTOM_HEADERS).headers,
        *([row.get(name) for name in layout.columns] for row in rows),
    ]


_EMAILS = {
    "home_email": "A@Example.org",
    "external_email": "a2@example.net",
    "work_email": "W1@Example.com",
}
EXAMPLE_EXPORTS = {
    "member_contacts": make_export_records(
        layouts.CONTACTS,
        {
            "member_id": 1,
            "job_id": 10,
            "first_name": "MARY ANN",
            "cell_phone": "(200) 100-0101 ext. 7",
            **_EMAILS,
        },
        {
            "member_id": 2,
            "first_name": "bo",
            "external_email": "c@example.org",
            "work_email": "w2@example.com",
        },
        {
            "member_id": 3,
            "home_email": "C@example.org",
            "cell_phone": "2001000103",
            "phone_allowed": "FALSE",
        },
        {
            "member_id": 4,
            "home_email": "d@example.org",
            "work_email": "w4@example.com",
            "email_allowed": "false",
        },
    ),
    "member_jobs": make_export_records(
        layouts.JOBS,
        {"type_date": "1/1/2025", "job_active": "FALSE", **_EMAILS},
        {"type_date": "9/1/2020", "unit_code": "07", **_EMAILS},
        {"type_date": "10/1/2024", "unit_code": "7", **_EMAILS},
    ),
    "member_positions": make_export_records(
        layouts.POSITIONS,
        {
            "member_id": 1,
            "position_name": "Local President",
            "position_active": " True",
        },
        {
            "member_id": 2,
            "position_name": "Local President",
            "position_active": "FALSE",
        },
    ),
    "member_enrolments": make_export_records(
        layouts.ENROLMENTS, *[{"member_id": 3, "program_active": "FALSE"}] * 2
    ),
    "member_addresses": make_export_records(
        layouts.ADDRESSES,
        {
            "member_id": 1,
            "street": '2 "New" St,\r\nRear',
            "zip": "00501",
            "updated_on": "10/1/2024",
        },
        {"member_id": 1, "street": "1 Old St", "updated_on": "9/1/2020"},
        {"member_id": 1, "street": "0 Undated St"},
        {"member_id": 2, "street": "3 Bad St", "zip": "1", "bad_address": "TRUE"},
    ),
    "job_sites": make_export_records(
        layouts.SITES,
        *[{"job_id": 10, "street": "9 Work Rd"}] * 2,
        {"street": "No Job Rd"},
    ),
    "unit_codes": [("unit", "contract"), ("7", "K1"), ("07", "K2")],
    "member_type_codes": [("from", "to")],
    "header_map": [
        layouts.HEADER_MAP_COLUMNS,
        ("Short #", "Roll No.", "member_id", "Roll No."),
        ("Work Email", "Office", "Email", "Private"),
        ("Giver", "gives", "Giver", "gives"),
    ],
}

_CHECKED_COLUMNS = (
    "Roll No.",
    "first_name",
    "Private",
    "Office",
    "cell_phone",
    "gives",
    "is_officer",
    "street",
    "zip",
    "work_address",
    "type_date",
    "contract_code",
)


def expected_first_member_rows(*job_fields: str) -> list[tuple]:
    details = (
        "w1@example.com",
        "12001000101",
        "N",
        "Y",
        '2 "New" St,\r\nRear',
        "00501",
        "9 Work Rd",
    )
    return [
        ("1", "Mary ann", email, *details, *job_fields)
        for email in ("a@example.org", "a2@example.net")
    ]


EXPECTED = {
    "personal": [
        *expected_first_member_rows("09-01-2020", "K2"),
        ("3", "", "c@example.org", "", "", "Y", "N", *[""] * 5),
    ],
    "work": [
        *expected_first_member_rows("10-01-2024", "K1"),
        ("2", "Bo", "", "w2@example.com", "", "N", "N", *[""] * 5),
    ],
}


@pytest.fixture
def publish(spark, tmp_path):
    def run_publish(**overrides):
        for name, records in (EXAMPLE_EXPORTS | overrides).items():
            (tmp_path / f"{name}.csv").write_bytes(
                (BYTE_ORDER_MARK + to_csv_text(records)).encode()
            )
        return publish_from_csv(
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            source_headers=CUSTOM_HEADERS,
            multi_line=True,
        )

    return run_publish


@pytest.fixture
def releases(spark, tmp_path) -> Releases:
    return Releases(spark, str(tmp_path / "out"))


def read_checked_columns(folder: str) -> list[tuple]:
    header, records = read_csv_folder(folder)
    assert len(header) == 34
    return [
        tuple(record[header.index(name)] for name in _CHECKED_COLUMNS)
        for record in records
    ]


def test_publishes_example_and_replaces_release_only_on_successful_rerun(
    publish, releases
):
    summary_df = publish().drop("headers")
    first_release = releases.current()
    for output, expected in (EXPECTED | {"sample": EXPECTED["personal"]}).items():
        assert bag(read_checked_columns(f"{first_release}/{output}")) == bag(expected)
    assert bag(summary_df) == bag(
        [
            ("personal", 3, 3, 2, 2, 2),
            ("work", 3, 2, 2, 2, 2),
            ("sample", 3, *[None] * 4),
        ]
    )

    with pytest.raises(PySparkException, match="Local Code is not an integer: 12.0"):
        publish(
            member_jobs=make_export_records(
                layouts.JOBS, {"local_code": "12.0", "job_active": "FALSE"}
            )
        )
    assert releases.current() == first_release
    assert sorted(map(str, Path(releases.root).glob("[!.]*"))) == [
        first_release,
        f"{releases.root}/CURRENT",
    ]

    publish(member_contacts=make_export_records(layouts.CONTACTS))
    assert all(
        read_checked_columns(f"{releases.current()}/{output}") == []
        for output in ("personal", "work", "sample")
    )


def test_reports_all_missing_export_columns_before_writing(publish, releases):
    with pytest.raises(MissingColumnsError) as exc_info:
        publish(member_positions=[["Short #"]], member_enrolments=[["Giver"]])
    missing = {
        "member_positions": ["Position Active", "Position Name"],
        "member_enrolments": ["Short #"],
    }
    assert exc_info.value.missing == missing
    assert not Path(releases.root).exists()


def test_reports_all_missing_list_columns_before_writing(publish, releases):
    with pytest.raises(MissingColumnsError) as exc_info:
        publish(
            header_map=[
                *EXAMPLE_EXPORTS["header_map"],
                ("shift", "a", "shift", "a"),
                ("fax", "b", "zip", "b"),
            ]
        )
    assert exc_info.value.missing == {
        "the personal list": ["shift"],
        "the work list": ["fax", "shift"],
    }
    assert not Path(releases.root).exists()


def test_duplicate_lookup_key_fails_job(publish):
    with pytest.raises(RepeatedKeyError):
        publish(
            code_maps=[
                layouts.CODE_MAP_COLUMNS,
                ("unit", "7", "K1"),
                ("unit", "7", "K2"),
            ]
        )


def test_truncated_export_is_not_published(spark, publish, releases, tmp_path):
    with pytest.raises(RepeatedKeyError):
        publish(unit_codes=[("unit", "contract"), ("7", "K1"), ("7", "K2")])
    with (tmp_path / "member_contacts.csv").open("a") as contacts_file:
        contacts_file.write('5,,"cut\r\n6\r\n')
    with pytest.raises(TruncatedFileError, match="member_contacts"):
        publish_from_csv(
            spark,
            str(tmp_path),
            releases.root,
            source_headers=CUSTOM_HEADERS,
            multi_line=True,
        )
    assert not Path(releases.root).exists()


def test_publish_runs_accepts_any_input_name_and_format_and_keeps_release_on_rejection(
    spark, releases, tmp_path
):
    contacts = [
        {"member_id": 1, "home_email": "a@example.org", "work_email": "w@example.org"},
        {"home_email": "b@example.org"},
    ]
    default_paths = find_input_paths(
        spark, write_tables(tmp_path / "tables", member_contacts=contacts), "parquet"
    )
    (tmp_path / "May contacts.txt").write_text(
        to_csv_text(make_export_records(layouts.CONTACTS, contacts[1]))
    )
    (tmp_path / "June.dat").write_text(to_csv_text([layouts.CONTACTS.headers[:-2]]))
    contacts_file_by_run = {5: "June.dat", 6: "May contacts.txt"}
    runs = {4: default_paths} | {
        run: default_paths | {"member_contacts": str(tmp_path / name)}
        for run, name in contacts_file_by_run.items()
    }

    missing = ["member_contacts.Email Allowed", "member_contacts.Phone Allowed"]
    counts_before = [
        ("personal", 2, 2, 0),
        ("work", 1, 1, 0),
        ("sample", 2, None, None),
    ]
    counts_after = [("personal", 1, 1, 1), ("work", 0, 0, 1), ("sample", 1, None, None)]
    outcomes = [
        (4, "published", [], 4, counts_before),
        (5, "refused", missing, 4, counts_before),
        (6, "published", [], 6, counts_after),
    ]
    expected = [
        (run, output, *outcome, *counts)
        for run, *outcome, outputs in outcomes
        for output, *counts in outputs
    ]
    assert bag(publish_runs(spark, runs, releases.root)) == bag(expected)
