"""Views with one row per member, and the reports on reach and leadership that follow from them.

Each export is reduced to one row per member before any join, so the joins share one
partitioning and a catch-all member weighs no more than any other.
"""

from pyspark.sql import DataFrame

from rosterpost.functions.sql import names_where
from rosterpost.functions.text import is_false
from rosterpost.operators.clean import normalize_names, normalize_phones
from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate, distinct_keys, aggregate_groups
from rosterpost.operators.joins import enrich, filter_by_keys
from rosterpost.operators.lookup import CodeMaps
from rosterpost.operators.rules import drop_null_keys
from rosterpost.plans.addresses import latest_addresses
from rosterpost.plans.audiences import (
    ADDRESS_COLUMNS,
    AUDIENCES,
    EMAIL_COLUMNS,
    NAME_COLUMNS,
    ROLE_FLAGS,
)
from rosterpost.plans.channels import resolve_phone_owners
from rosterpost.plans.contacts import get_first_contact_rows
from rosterpost.plans.contracts import collect_contract_codes_by_member
from rosterpost.plans.jobs import get_current_jobs
from rosterpost.plans.members import (
    get_enrolled_members,
    join_by_member,
    build_role_flags,
)
from rosterpost.plans.register import get_listed_emails
from rosterpost.sources.exports import Exports


def _get_member_names(contacts: DataFrame) -> DataFrame:
    return normalize_names(get_first_contact_rows(contacts), NAME_COLUMNS)


def _aggregate_owned_emails(contacts: DataFrame, summary: str) -> DataFrame:
    """Per member, ``personal`` and ``work``: this aggregate function of the emails it owns there."""
    owners = drop_null_keys(get_listed_emails(contacts), ["member_id"])
    per_list = {
        each.name: f"{summary}(IF(list_name = '{each.name}', email, NULL))"
        for each in AUDIENCES
    }
    return aggregate(owners, ["member_id"], **per_list)


def build_member_directory(exports: Exports, codes: CodeMaps) -> DataFrame:
    """One row per member, with its mailable emails, contracts, current job, enrolment and address."""
    jobs = get_current_jobs(exports.jobs, ["local_code", "agency_code", "member_type"])
    members = join_by_member(
        _get_member_names(exports.contacts),
        _aggregate_owned_emails(exports.contacts, "collect_list"),
        collect_contract_codes_by_member(exports.contracts, codes),
        codes.recode(jobs, "member_type", "member_type"),
        get_enrolled_members(exports.enrolments),
        latest_addresses(exports.addresses),
    )
    return members.selectExpr(
        "member_id",
        *NAME_COLUMNS,
        "coalesce(sort_array(personal), array()) AS personal_emails",
        "coalesce(sort_array(work), array()) AS work_emails",
        "coalesce(contract_codes, array()) AS contract_codes",
        "local_code",
        "agency_code",
        "member_type",
        "in_program IS NOT NULL AS in_program",
        *ADDRESS_COLUMNS,
    )


def build_leadership_roster(exports: Exports) -> DataFrame:
    """One row per member and role, with the member's local, best email and number of peers there."""
    holders = build_role_flags(exports.positions)
    sources = (
        _get_member_names(exports.contacts),
        get_current_jobs(exports.jobs, ["local_code"]),
        _aggregate_owned_emails(exports.contacts, "min"),
    )
    details = join_by_member(
        *(filter_by_keys(source, holders, "member_id") for source in sources)
    )
    held = names_where(
        {flag.removeprefix("is_"): f"{flag} = 'Y'" for flag in ROLE_FLAGS}
    )
    roster = join_by_member(holders, details).selectExpr(
        "member_id",
        f"explode({held}) AS role_name",
        "local_code",
        *NAME_COLUMNS,
        "coalesce(personal, work) AS email",
    )
    keys = ["local_code", "role_name"]
    return enrich(
        roster, aggregate(roster, keys, n_holders="count(*)"), keys, null_safe=True
    )


def find_unreachable_members(contacts: DataFrame, addresses: DataFrame) -> DataFrame:
    """The members who own no email and no phone number and have no street, and why, per channel."""

    def reason(value: str, consent: str) -> str:
        return f"""CASE bool_and({is_false(consent)}) FILTER (WHERE {value} IS NOT NULL)
            WHEN true THEN 'refused' WHEN false THEN 'taken' ELSE 'none_on_file'
        END"""

    reasons = aggregate(
        normalize_phones(drop_null_keys(contacts, ["member_id"]), ["cell_phone"]),
        ["member_id"],
        email_reason=reason(f"coalesce({', '.join(EMAIL_COLUMNS)})", "email_allowed"),
        phone_reason=reason("cell_phone", "phone_allowed"),
    )
    owners = (
        get_listed_emails(contacts),
        resolve_phone_owners(contacts, ["member_id"]),
    )
    reached = distinct_keys(
        union_all(each.selectExpr("member_id") for each in owners), "member_id"
    )
    homes = latest_addresses(addresses, ["street", "is_suppressed"])
    return (
        join_by_member(reasons.join(reached, "member_id", "left_anti"), homes)
        .filter("street IS NULL")
        .selectExpr(
            *reasons.columns,
            "IF(is_suppressed, 'suppressed', 'none_on_file') AS mail_reason",
        )
    )


def compute_channel_reach(exports: Exports) -> DataFrame:
    """How many members each channel reaches, per employer within a local, per local and in all."""
    members = join_by_member(
        distinct_keys(exports.contacts, "member_id"),
        _aggregate_owned_emails(exports.contacts, "count"),
        get_current_jobs(exports.jobs, ["local_code", "agency_code"]),
        get_enrolled_members(exports.enrolments),
        latest_addresses(exports.addresses, ["street"]),
    )
    # A rollup of no rows has no total; one row that counts for nothing makes sure of it.
    nobody = members.sparkSession.sql("SELECT bigint(NULL) AS member_id")
    totals = aggregate_groups(
        union_all([members, nobody]).rollup("local_code", "agency_code"),
        level="CASE grouping_id() WHEN 0 THEN 'employer' WHEN 1 THEN 'local' ELSE 'total' END",
        n_members="count(member_id)",
        n_personal="count_if(personal > 0)",
        n_work="count_if(work > 0)",
        n_any_email="count_if(personal + work > 0)",
        n_postal="count(street)",
        n_in_program="count(in_program)",
    )
    return totals.filter("n_members > 0 OR level = 'total'").selectExpr(
        "level", "* EXCEPT (level)", "try_divide(n_any_email, n_members) AS email_share"
    )
