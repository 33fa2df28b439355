"""Work site membership and steward call assignments."""

from pyspark.sql import DataFrame

from rosterpost.functions.text import phone_digits
from rosterpost.operators.clean import normalize_names
from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate, keep_first
from rosterpost.operators.joins import enrich, join_many_to_many
from rosterpost.operators.ordering import number_rows
from rosterpost.operators.rules import (
    drop_null_keys,
    drop_computed_nulls,
    keep_unless_false,
)
from rosterpost.plans.audiences import NAME_COLUMNS
from rosterpost.plans.members import ROLE_TITLES, build_role_flags
from rosterpost.workspace import materialize


def _job_sites(sites: DataFrame) -> DataFrame:
    return (
        drop_null_keys(sites, ["work_site_code"])
        .selectExpr("job_id", "work_site_code")
        .distinct()
    )


def get_site_members(
    contacts: DataFrame, sites: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return ``work_site_code``, ``member_id`` and ``is_steward`` for each job linking a member to a site."""
    stewards = build_role_flags(positions, {"is_steward": ROLE_TITLES["is_steward"]})
    job_members = (
        drop_null_keys(contacts, ["job_id", "member_id"])
        .selectExpr("job_id", "member_id")
        .distinct()
    )
    return join_many_to_many(
        _job_sites(sites), enrich(job_members, stewards, ["member_id"]), ["job_id"]
    ).drop("job_id")


def count_stewards_by_site(
    contacts: DataFrame, sites: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute the member count, steward count and members per steward for every work site."""
    site_members = union_all(
        [get_site_members(contacts, sites, positions), _job_sites(sites).drop("job_id")]
    ).distinct()
    counts = aggregate(
        site_members,
        ["work_site_code"],
        n_members="count(member_id)",
        n_stewards="count(is_steward)",
    )
    return counts.selectExpr(
        "*", "try_divide(n_members, n_stewards) AS members_per_steward"
    )


def _callable_members(contacts: DataFrame) -> DataFrame:
    """Return the name and phone number from each member's first row with a valid number and no phone opt-out."""
    candidates = keep_unless_false(
        drop_null_keys(contacts, ["member_id"]), "phone_allowed"
    ).selectExpr(
        "member_id",
        "row_no",
        *NAME_COLUMNS,
        f"{phone_digits('cell_phone')} AS phone_digits",
    )
    first_rows = keep_first(
        drop_computed_nulls(candidates, "phone_digits"), ["member_id"], ["row_no"]
    )
    return normalize_names(first_rows.drop("row_no"), NAME_COLUMNS)


def assign_calls(
    contacts: DataFrame, sites: DataFrame, positions: DataFrame
) -> DataFrame:
    """Assign each callable non-steward member to one work site and a steward at that site.

    Uses the member's first site with a steward, falling back to their first site. Members and stewards
    are each numbered in site order and matched round-robin on row number modulo the site's steward count.
    Row numbers are consecutive within a site, so its call lists differ in size by at most one and no site
    has to fit in a single task.
    """
    site_members = materialize(get_site_members(contacts, sites, positions).distinct())
    stewards = number_rows(
        site_members.filter("is_steward = 'Y'"),
        ["work_site_code", "member_id"],
        "number",
    )
    steward_counts = aggregate(stewards, ["work_site_code"], n_stewards="count(*)")
    round_robin_expr = "number % n_stewards AS turn"
    callers = enrich(stewards, steward_counts, ["work_site_code"]).selectExpr(
        "work_site_code", round_robin_expr, "member_id AS steward_id"
    )

    candidate_sites = enrich(
        site_members, steward_counts, ["work_site_code"]
    ).selectExpr("*", "n_stewards IS NULL AS is_uncovered")
    assigned_sites = keep_first(
        candidate_sites, ["member_id"], ["is_uncovered", "work_site_code"]
    )
    all_stewards = build_role_flags(
        positions, {"is_steward": ROLE_TITLES["is_steward"]}
    )
    members = (
        _callable_members(contacts)
        .join(all_stewards, "member_id", "left_anti")
        .join(assigned_sites, "member_id", "left")
    )
    numbered = number_rows(
        members, ["work_site_code", "member_id"], "number"
    ).selectExpr("*", round_robin_expr)
    return enrich(numbered, callers, ["work_site_code", "turn"]).select(
        "member_id", *NAME_COLUMNS, "phone_digits", "work_site_code", "steward_id"
    )
