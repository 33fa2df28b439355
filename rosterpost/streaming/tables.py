"""Streaming versions of the prepared tables.

Each is a single order-independent streaming aggregation with fixed-size state per key.
There is no watermark, because a higher-priority row must be applied however late it arrives.
Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
"""

from pyspark.sql import DataFrame

from rosterpost.functions.sql import literal, names_where, struct
from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate, rollup_flags
from rosterpost.operators.lookup import CodeMaps
from rosterpost.operators.rules import keep_unless_false
from rosterpost.plans.addresses import latest_addresses
from rosterpost.plans.audiences import (
    ADDRESS_COLUMNS,
    MEMBER_FLAGS,
    PERSONAL,
    ROLE_FLAGS,
    WORK,
)
from rosterpost.plans.contacts import explode_email_candidates, resolve_email_owners
from rosterpost.plans.jobs import (
    JOB_RECENCY,
    filter_active_jobs,
    with_job_codes,
    with_type_time,
)
from rosterpost.plans.members import filter_tracked_positions
from rosterpost.sources.layouts import EXPORTS
from rosterpost.streaming.jobs import LiveTable


def personal_contacts(contacts: DataFrame, folder: str) -> LiveTable:
    """Track the owner and cumulative candidate count of each mailable personal email."""
    return LiveTable(
        resolve_email_owners(contacts, PERSONAL, n_candidates="count(*)"),
        folder,
        ["email"],
    )


def home_addresses(addresses: DataFrame, folder: str) -> LiveTable:
    """Track each member's latest address, which is blank if that version is suppressed."""
    latest = latest_addresses(addresses, ["row_no", *ADDRESS_COLUMNS, "updated_time"])
    return LiveTable(latest, folder, ["member_id"])


def member_flags(positions: DataFrame, enrolments: DataFrame, folder: str) -> LiveTable:
    """Track each member's program and role flags as ``Y`` or ``N``. Once set, a flag is never cleared."""
    events = union_all(
        [
            filter_tracked_positions(positions).selectExpr("member_id", *ROLE_FLAGS),
            enrolments.selectExpr("member_id", "true AS in_program"),
        ]
    )
    flags = rollup_flags(events, "member_id", MEMBER_FLAGS).selectExpr(
        "member_id", *(f"IF({flag}, 'Y', 'N') AS {flag}" for flag in MEMBER_FLAGS)
    )
    return LiveTable(flags, folder, ["member_id"])


def work_matches(
    contacts: DataFrame, jobs: DataFrame, code_maps: CodeMaps, folder: str
) -> LiveTable:
    """Match each mailable work email to its owner and its latest active job.

    A stream-stream join would keep every row in state indefinitely. Aggregating the union of
    the two streams keeps only the top-ranked contact and job per email.
    """
    contact_columns = ["row_no", "member_id"]
    job_columns = [
        *JOB_RECENCY,
        "local_code",
        "agency_code",
        "member_type",
        "unit_code",
    ]
    owners = explode_email_candidates(
        keep_unless_false(contacts, "email_allowed"),
        WORK.email_columns,
        contact_columns,
    )
    active_jobs = explode_email_candidates(
        with_type_time(filter_active_jobs(jobs)), WORK.email_columns, job_columns
    )
    candidates = union_all(
        [
            owners.selectExpr("email", f"{struct(contact_columns)} AS contact"),
            active_jobs.selectExpr("email", f"{struct(job_columns)} AS job"),
        ]
    )
    best = aggregate(
        candidates, ["email"], contact="min(contact)", job="max(job)"
    ).filter("contact IS NOT NULL")
    matches = best.selectExpr(
        "email", "contact.member_id", "contact.row_no AS contact_row_no", "job.*"
    )
    updates = with_job_codes(matches, code_maps).selectExpr(
        "email",
        "member_id",
        "contact_row_no",
        "row_no AS job_row_no",
        "local_code",
        "agency_code",
        "member_type",
        "contract_code",
    )
    return LiveTable(updates, folder, ["email"])


def daily_deliveries(files: DataFrame, folder: str) -> LiveTable:
    """Track the file count, total bytes and missing or empty exports for each delivery day."""
    file_sizes = files.selectExpr(
        "date(delivered_at) AS delivery_day",
        "delivered_at",
        "export_name",
        "octet_length(content) AS n_bytes",
    )
    is_absent = {
        export.name: f"NOT bool_or(export_name = {literal(export.name)} AND n_bytes > 0)"
        for export in EXPORTS
    }
    daily_stats = aggregate(
        file_sizes,
        ["delivery_day"],
        n_files="count(*)",
        n_bytes="sum(n_bytes)",
        absent_exports=names_where(is_absent),
        last_delivery="max(delivered_at)",
    )
    return LiveTable(daily_stats, folder, ["delivery_day"])
