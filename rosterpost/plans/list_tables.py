"""Materialize the lists' join inputs, bucketed by each successive join key: email, job id and member id."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from rosterpost.functions.sql import literal, literals
from rosterpost.operators.buckets import (
    KeyedTable,
    SkewSplit,
    count_buckets,
    coalesce_scan,
    split_hot_keys,
    store_by,
)
from rosterpost.operators.columns import union_all
from rosterpost.operators.joins import SaltedJoin
from rosterpost.plans.addresses import (
    get_address_versions,
    select_site_columns,
    get_work_sites,
)
from rosterpost.plans.audiences import AUDIENCES, JOB_COLUMNS, Audience
from rosterpost.plans.contacts import (
    OWNER_COLUMNS,
    get_candidates_for_both_lists,
    resolve_owners_for_both_lists,
)
from rosterpost.plans.jobs import explode_job_candidates, select_jobs_per_audience
from rosterpost.plans.list_skew import ListSkew, measure_skew
from rosterpost.plans.members import RoleTitles, get_enrolled_members, build_role_flags
from rosterpost.sources.exports import Exports
from rosterpost.sources.layouts import LIST_EXPORTS
from rosterpost.workspace import run_concurrently

UNCODED_JOB_COLUMNS = tuple(
    column for column in JOB_COLUMNS if column != "contract_code"
)


class ListTables(NamedTuple):
    """Bucketed tables used to build the lists.

    ``entries`` has one row per list and email, and ``placed`` has one row per entry and work site.
    ``members`` holds the enrolment, role and address version tables, and is empty if no list is requested.
    """

    entries: KeyedTable
    sites: KeyedTable
    placed: KeyedTable
    members: Sequence[KeyedTable]
    skew: ListSkew


def select_list_entries(
    entries: DataFrame, audience: Audience, *columns: str
) -> DataFrame:
    """Filter entries to one list and select the email, the owner columns and any extra ``columns``."""
    list_entries = entries.filter(f"list_name = {literal(audience.name)}")
    return list_entries.selectExpr("email", "row_no", *OWNER_COLUMNS, *columns)


def _entries(share: SkewSplit, audiences: Sequence[Audience]) -> DataFrame:
    """Build one row per list and email with its owner. Job columns are populated only for ``audiences``."""

    def build_case_expr(
        case_audiences: Sequence[Audience], suffix: str, column: str
    ) -> str:
        cases = " ".join(
            f"WHEN {literal(audience.name)} THEN {audience.name}{suffix}.{column}"
            for audience in case_audiences
        )
        return f"CASE list_name {cases} END AS {column}"

    emails = resolve_owners_for_both_lists(share.tables[0])
    columns = [
        build_case_expr(AUDIENCES, "", column)
        for column in ("slot", "row_no", *OWNER_COLUMNS)
    ]
    if audiences:
        emails = emails.join(
            select_jobs_per_audience(share.tables[1], audiences, UNCODED_JOB_COLUMNS),
            "email",
            "left",
        )
        columns += [
            build_case_expr(audiences, "_job", column) for column in UNCODED_JOB_COLUMNS
        ]
    exploded = emails.selectExpr(
        "*",
        f"explode(array({literals(audience.name for audience in AUDIENCES)})) AS list_name",
    )
    return (
        exploded.selectExpr("list_name", "email", *columns)
        .filter("slot IS NOT NULL")
        .drop("slot")
    )


def _join_work_sites(share: SkewSplit, skew: ListSkew) -> DataFrame:
    entries, sites = share.tables
    site_join = SaltedJoin(
        "job_id", skew.jobs if share.is_crowded else (), get_work_sites(sites)
    )
    return site_join.finish(site_join.spread(entries))


def materialize_list_tables(
    exports: Exports, audiences: Sequence[Audience], titles: RoleTitles
) -> ListTables:
    """Materialize the bucketed tables for the given audiences, scanning each export once."""
    inputs = [
        (get_candidates_for_both_lists(exports.contacts), "email"),
        (select_site_columns(exports.sites), "job_id"),
    ]
    if audiences:
        inputs += [
            (
                explode_job_candidates(exports.jobs, audiences, UNCODED_JOB_COLUMNS),
                "email",
            ),
            (get_enrolled_members(exports.enrolments), "member_id"),
            (build_role_flags(exports.positions, titles), "member_id"),
            (get_address_versions(exports.addresses), "member_id"),
        ]
    spark = exports.contacts.sparkSession
    sizes = run_concurrently(
        spark, (partial(exports.rough_size, layout) for layout in LIST_EXPORTS)
    )
    n_buckets = count_buckets(spark, max(sizes))
    write_bucketed = partial(store_by, n_buckets=n_buckets)
    tables = run_concurrently(
        spark,
        (
            partial(write_bucketed, coalesce_scan(df, n_buckets), key)
            for df, key in inputs
        ),
    )
    candidates, (sites,), members = (
        [table for table in tables if table.key == key]
        for key in ("email", "job_id", "member_id")
    )

    entries = write_bucketed(
        union_all(_entries(split, audiences) for split in split_hot_keys(candidates)),
        "job_id",
    )
    owners = (
        select_list_entries(entries.rows, audience).withColumnRenamed(
            "email", audience.email_columns[0]
        )
        for audience in AUDIENCES
    )
    skew = measure_skew(union_all(owners), sites.rows)
    splits = split_hot_keys([entries, sites], also=(job.value for job in skew.jobs))
    entries_with_sites = write_bucketed(
        union_all(_join_work_sites(split, skew) for split in splits), "member_id"
    )
    return ListTables(entries, sites, entries_with_sites, members, skew)
