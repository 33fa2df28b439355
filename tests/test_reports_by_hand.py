"""Tests for reports on small tables, with hand-computed expected results. All personal data is synthetic."""

from collections import Counter, defaultdict
from datetime import date
from itertools import groupby

import pytest

from rosterpost.queries import changes, emails, outreach, quality
from rosterpost.sources.releases import Releases
from tests.support import (
    bag,
    run_named_sql,
    read_csv_folder,
    read_tables,
    settings,
    write_tables,
)


def test_email_lineage(spark, tmp_path):
    contacts = [
        {"member_id": 1, "external_email": "A", "work_email": "a"},
        {"member_id": 2, "home_email": "a", "external_email": "a"},
        {
            "member_id": 3,
            "home_email": "b",
            "work_email": "N/A",
            "email_allowed": "false",
        },
    ]
    assert bag(
        emails.email_lineage(spark, write_tables(tmp_path, member_contacts=contacts))
    ) == bag(
        [
            (1, "external", 1, "a", "taken", 2),
            (1, "work", 1, "a", "kept", 1),
            (2, "home", 2, "a", "kept", 2),
            (2, "external", 2, "a", "repeat", 2),
            (3, "home", 3, "b", "opted_out", None),
        ]
    )


def test_orphan_keys(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        member_contacts=[{"member_id": 1, "job_id": 10}, {"member_id": 2}, {}],
        member_jobs=[
            {"member_id": member_id} for member_id in (1, 7, 7, 8, None, None, None)
        ],
        job_sites=[{"job_id": 10}],
    )
    counts_by_table = {
        row.table_name: row[1:] for row in quality.orphan_keys(spark, folder).collect()
    }
    assert counts_by_table.pop("member_jobs") == (
        7,
        3,
        3,
        2,
        1,
        2,
    ) and counts_by_table.pop("job_sites") == (1, 0, 0, 0, 0, 1)
    assert list(counts_by_table.values()) == [(0, 0, 0, 0, 2, 0)] * 4


def test_unreachable_members(spark, tmp_path):
    shared_contact = {"home_email": "a", "cell_phone": "2001000100"}
    opt_outs = {"email_allowed": "FALSE", "phone_allowed": "FALSE"}
    contact_details = [
        shared_contact,
        shared_contact,
        shared_contact | opt_outs,
        {"cell_phone": "12"},
        {},
    ]
    folder = write_tables(
        tmp_path,
        member_contacts=[
            {"member_id": member_id} | row
            for member_id, row in enumerate(contact_details)
        ],
        member_addresses=[
            {"member_id": 2, "street": "x", "bad_address": "TRUE"},
            {"member_id": 4, "street": "y"},
        ],
    )
    assert bag(outreach.unreachable_members(spark, folder)) == bag(
        [
            (1, "taken", "taken", "none_on_file"),
            (2, "refused", "refused", "suppressed"),
            (3, *["none_on_file"] * 3),
        ]
    )


def test_contact_changes(spark, tmp_path):
    def make_contacts(*rows: tuple) -> list[dict]:
        return [
            dict(
                zip(
                    (
                        "member_id",
                        "job_id",
                        "first_name",
                        "home_email",
                        "email_allowed",
                    ),
                    row,
                )
            )
            for row in rows
        ]

    folder = write_tables(
        tmp_path,
        prior_contacts=make_contacts(
            (1, 1, "Al", "a", "Y"), (2, 2, "Bo", "b", "TRUE"), (3, 3), (4, None)
        ),
        member_contacts=make_contacts(
            (1, 1, "Al", "A", "N"), (1, 1, "Later"), (2, 2, "BO", "b", "FALSE"), (3, 5)
        ),
    )
    assert bag(changes.contact_changes(spark, folder)) == bag(
        [
            (2, 2, "changed", ["email_allowed", "first_name"]),
            (3, 3, "removed", []),
            (3, 5, "added", []),
        ]
    )


def test_steward_coverage(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        member_contacts=[
            {"member_id": m, "job_id": j}
            for m, j in [(1, 10), (1, 10), (1, 11), (2, 10), (3, 12), (None, 10)]
        ],
        job_sites=[
            {"job_id": j, "work_site_code": s}
            for j, s in [(10, "A"), (11, "A"), (12, "B"), (13, "C"), (12, "NA")]
        ],
        member_positions=[
            (1, "Steward", "true"),
            (3, "Steward", None),
            (3, "steward", "true"),
        ],
    )
    assert bag(outreach.steward_coverage(spark, folder)) == bag(
        [("A", 2, 1, 2.0), ("B", 1, 0, None), ("C", 0, 0, None)]
    )


def test_imputed_addresses(spark, tmp_path):
    columns = ("member_id", "street", "city", "state", "zip", "bad_address")
    rows = [
        (1, "1 Elm St", None, None, "501-1234", None),
        (2, " 9  OAK St", "dale ", None, "N/A", None),
        (3, "5 Far Rd", None, None, None, None),
        (4, "2 Elm St", "Aville", "AA", "00501", "TRUE"),
        (None, "9 Oak St", "Dale", "DD", "501", None),
        (None, None, "Cove", "DD", "00501", None),
    ]
    folder = write_tables(
        tmp_path, member_addresses=[dict(zip(columns, row)) for row in rows]
    )
    assert bag(outreach.imputed_addresses(spark, folder)) == bag(
        [
            (1, "1 Elm St", "Cove", "DD", "501-1234", ["city", "state"]),
            (2, " 9  OAK St", "dale ", None, "00501", ["zip"]),
            (3, "5 Far Rd", None, None, None, []),
        ]
    )


def test_membership_by_month(spark, tmp_path):
    columns = ("member_id", "local_code", "member_type", "type_date")
    rows = [
        (1, 7, "Fee", "2025-09-30"),
        (1, 8, "Fee", "2025-11-02"),
        (1, 7, "Full", "2025-11-02"),
        (2, 7, "Unmapped", "10/15/2025"),
        (2, 9, "Full", "2026-01-01"),
        (3, 7, "Full", "soon"),
    ]
    codes = [("member_type", "Fee", "F"), ("member_type", "Full", "M")]
    folder = write_tables(
        tmp_path, member_jobs=[dict(zip(columns, row)) for row in rows], code_maps=codes
    )
    half_share_months = [
        (date(2025, 10, 31), "F"),
        (date(2025, 11, 30), "M"),
        (date(2025, 12, 31), "M"),
    ]
    expected = [(date(2025, 9, 30), 7, "F", 1, 1.0)] + [
        (month_end, 7, t, 1, 0.5)
        for month_end, mapped_type in half_share_months
        for t in (mapped_type, None)
    ]
    assert bag(changes.membership_by_month(spark, folder)) == bag(expected)


@pytest.fixture
def crowded_site(tmp_path) -> str:
    """Write tables for a site with 60 members and seven stewards, plus small sites with one steward or none."""
    jobs = [(member_id, 1) for member_id in range(60)] + [
        (5, 2),
        (20, 0),
        (70, 2),
        (71, 0),
        (72, None),
    ]
    return write_tables(
        tmp_path / "crowded",
        member_contacts=[
            {"member_id": member_id, "job_id": job_id, "cell_phone": "200-100-0100"}
            for member_id, job_id in jobs
        ],
        job_sites=[
            {"job_id": job_id, "work_site_code": f"S{job_id}"} for job_id in range(3)
        ],
        member_positions=[(member_id, "Steward", "TRUE") for member_id in range(7)],
    )


@pytest.mark.parametrize("tables", ["crowded_site", "awkward"])
def test_calls_are_distributed_evenly_across_site_stewards(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    contacts = sorted(run_named_sql(folder, "contacts"), key=lambda row: -row["row_no"])
    stewards = {
        row["member_id"]
        for row in run_named_sql(folder, "member_roles")
        if row["is_steward"]
    }
    sites_by_member = defaultdict(set)
    for site in run_named_sql(folder, "sites"):
        for row in contacts:
            if (
                site["work_site_code"]
                and row["job_id"] is not None
                and row["job_id"] == site["job_id"]
            ):
                sites_by_member[row["member_id"]].add(site["work_site_code"])
    covered_sites = {site for steward in stewards for site in sites_by_member[steward]}
    expected = {
        row["member_id"]: (row["proper_first"], row["proper_last"], row["phone_digits"])
        for row in contacts
        if row["phone_digits"]
        and row["allows_phone"] is not False
        and row["member_id"] not in {None, *stewards}
    }

    calls = outreach.steward_call_lists(spark, folder, str(tmp_path / "out")).collect()
    assert bag(call[:4] for call in calls) == bag(
        (member_id, *details) for member_id, details in expected.items()
    )
    for call in calls:
        member_sites = sites_by_member[call.member_id]
        assert call.work_site_code in (
            member_sites & covered_sites or member_sites or {None}
        )
        assert call.steward_id in (
            {s for s in stewards if call.work_site_code in sites_by_member[s]} or {None}
        )
    n_calls = Counter(call[4:] for call in calls)
    for site in covered_sites:
        list_sizes = [
            n_calls[site, steward]
            for steward in stewards
            if site in sites_by_member[steward]
        ]
        assert max(list_sizes) - min(list_sizes) <= 1

    _, records = read_csv_folder(Releases(spark, str(tmp_path / "out")).current())
    grouped_steward_ids = [
        steward for steward, _ in groupby(record[-1] for record in records) if steward
    ]
    assert len(grouped_steward_ids) == len(set(grouped_steward_ids))
    reversed_folder = write_tables(
        tmp_path / "backwards",
        **{name: rows[::-1] for name, rows in read_tables(folder).items()},
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert bag(outreach.steward_call_lists(spark, reversed_folder)) == bag(calls)
