"""Data quality checks for export issues that the list pipeline would silently ignore."""

from datetime import date

from pyspark.sql import DataFrame

from rosterpost.functions.dates import parse_time
from rosterpost.functions.sql import is_in, literal, literals, names_where
from rosterpost.functions.text import flag, normalize_text, matches, strip
from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate, distinct_keys
from rosterpost.operators.joins import enrich
from rosterpost.operators.lookup import CodeMaps
from rosterpost.operators.rules import drop_null_keys
from rosterpost.plans.addresses import get_work_sites
from rosterpost.plans.audiences import SITE_COLUMNS
from rosterpost.plans.members import ROLE_TITLES, RoleTitles, filter_active_positions
from rosterpost.sources import layouts
from rosterpost.sources.exports import Exports

AS_OF = date(2026, 1, 1)
SPREADSHEET_EPOCH = date(1899, 12, 30)
MAX_TITLE_DISTANCE = 2


def _unpivot_expr(columns: dict[str, str], label_column: str, value_column: str) -> str:
    """Build a ``stack`` expression that unpivots the columns into (label, value) rows."""
    pairs = ", ".join(f"{literal(name)}, {column}" for name, column in columns.items())
    return f"stack({len(columns)}, {pairs}) AS ({label_column}, {value_column})"


def _by_name(*columns: str) -> dict[str, str]:
    return dict(zip(columns, columns))


def find_unmapped_values(
    jobs: DataFrame, contracts: DataFrame, codes: CodeMaps
) -> DataFrame:
    """Find values missing from their lookup, suggesting any key that matches ignoring case and padding."""
    sources = (
        (jobs, {"unit": "unit_code", "member_type": "member_type"}),
        (contracts, {"contract": "contract_name"}),
    )
    values = union_all(
        df.selectExpr("member_id", _unpivot_expr(columns, "map_name", "from_value"))
        for df, columns in sources
    )
    unmapped = codes.unmapped(drop_null_keys(values, ["from_value"]))
    counts = aggregate(
        unmapped,
        ["map_name", "from_value"],
        n_rows="count(*)",
        n_members="count(DISTINCT member_id)",
    )
    join_key = f"{normalize_text('from_value')} AS folded"
    suggestions = aggregate(
        codes.table.selectExpr("*", join_key),
        ["map_name", "folded"],
        suggestion="min(from_value)",
    )
    return (
        counts.selectExpr("*", join_key)
        .join(suggestions, ["map_name", "folded"], "left")
        .selectExpr(
            "map_name",
            "from_value AS source_value",
            "n_rows",
            "n_members",
            "suggestion",
        )
    )


def compute_key_coverage(exports: Exports) -> DataFrame:
    """Compute referential integrity metrics for each export against the contacts export.

    A single shuffle counts rows per key across all tables, which avoids joins. The ``source``
    column holds each table's index, with 0 for contacts.
    """
    key_by_layout = {
        layout: "job_id" if layout == layouts.SITES else "member_id"
        for layout in layouts.EXPORTS
        if layout != layouts.CONTACTS
    }
    keys = [
        exports.contacts.selectExpr(
            "0 AS source", "stack(2, false, member_id, true, job_id) AS (is_job, id)"
        )
    ]
    agg_exprs = {"is_known": "bool_or(source = 0)"}
    stack_args = []
    for source, (layout, key) in enumerate(key_by_layout.items(), start=1):
        is_job = literal(key == "job_id")
        keys.append(
            exports.load(layout).selectExpr(
                f"{source} AS source", f"{is_job} AS is_job", f"{key} AS id"
            )
        )
        agg_exprs[layout.name] = f"count_if(source = {source})"
        stack_args.append(
            f"{literal(layout.name)}, {layout.name}, is_known AND is_job = {is_job}"
        )

    # Add a sentinel row so that every table appears in the result even when all are empty.
    keys.append(exports.contacts.sparkSession.sql("SELECT -1 AS source"))
    counts = aggregate(union_all(keys), ["is_job", "id"], **agg_exprs).selectExpr(
        "id IS NOT NULL AS has_key",
        f"stack({len(key_by_layout)}, {', '.join(stack_args)}) AS (table_name, n, is_known)",
    )
    return aggregate(
        counts,
        ["table_name"],
        n_rows="sum(n)",
        n_null_keys="sum(IF(has_key, 0, n))",
        n_orphan_rows="sum(IF(has_key AND NOT is_known, n, 0))",
        n_orphan_keys="count_if(has_key AND NOT is_known AND n > 0)",
        n_uncovered_keys="count_if(has_key AND is_known AND n = 0)",
        max_rows_per_key="max(IF(has_key, n, 0))",
    )


def find_invalid_dates(
    jobs: DataFrame, addresses: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Find dates that are spreadsheet serial numbers (with a repaired value), unparseable, or on or after ``as_of``."""
    sources = (
        (jobs, _by_name("birth_date", "type_date")),
        (addresses, _by_name("updated_on")),
    )
    values = union_all(
        df.selectExpr(
            "row_no", "member_id", _unpivot_expr(columns, "column_name", "raw_value")
        )
        for df, columns in sources
    )
    problems = f"""CASE WHEN {matches(strip("raw_value"), "[0-9]{1,5}")} THEN array('serial')
        ELSE CASE int({parse_time("raw_value")} < TIMESTAMP_NTZ '{as_of}')
            WHEN 1 THEN array() WHEN 0 THEN array('future') ELSE array('unreadable')
        END
    END"""
    repaired_date = f"date_add(DATE '{SPREADSHEET_EPOCH}', int({strip('raw_value')}))"
    return (
        drop_null_keys(values, ["raw_value"])
        .selectExpr(
            "column_name",
            "row_no",
            "member_id",
            "raw_value",
            f"explode({problems}) AS problem",
        )
        .selectExpr("*", f"IF(problem = 'serial', {repaired_date}, NULL) AS repaired")
    )


def count_flag_spellings(exports: Exports) -> DataFrame:
    """Count each distinct raw value of every flag column and show how it is parsed."""
    sources = (
        (exports.contacts, _by_name("email_allowed", "phone_allowed")),
        (exports.jobs, _by_name("job_active")),
        (exports.positions, _by_name("position_active")),
        (exports.enrolments, _by_name("program_active")),
        (exports.addresses, _by_name("mail_allowed", "bad_address")),
    )
    values = union_all(
        df.selectExpr(_unpivot_expr(columns, "column_name", "spelling"))
        for df, columns in sources
    )
    counts = aggregate(values, ["column_name", "spelling"], n_rows="count(*)")
    return counts.selectExpr(
        "column_name", "spelling", f"{flag('spelling')} AS reading", "n_rows"
    )


def find_multi_site_jobs(sites: DataFrame) -> DataFrame:
    """Find jobs with more than one distinct address, and list the columns that differ."""
    diff_conditions = {
        column: f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
        for column in SITE_COLUMNS
    }
    addresses = get_work_sites(drop_null_keys(sites, ["job_id"]))
    per_job = aggregate(
        addresses,
        ["job_id"],
        n_addresses="count(*)",
        differing_columns=names_where(diff_conditions),
    )
    return per_job.filter("n_addresses > 1")


def find_untracked_titles(
    positions: DataFrame, titles: RoleTitles = ROLE_TITLES
) -> DataFrame:
    """Find active position titles that map to no role.

    For each title, report its member count, how many of those members have no role at all, and the
    nearest tracked title within ``MAX_TITLE_DISTANCE`` edits.
    """
    tracked = sorted({title for variants in titles.values() for title in variants})
    is_tracked = is_in("position_name", tracked)
    active = filter_active_positions(positions)
    members_with_role = distinct_keys(
        active.filter(is_tracked), "member_id"
    ).selectExpr("*", "true AS has_role")
    untracked_positions = (
        active.filter(f"NOT {is_tracked}")
        .selectExpr("position_name", "member_id")
        .distinct()
    )
    counts = aggregate(
        enrich(untracked_positions, members_with_role, ["member_id"]),
        ["position_name"],
        n_members="count(member_id)",
        n_unflagged="count(member_id) - count(has_role)",
    )
    match_expr = f"struct(levenshtein({normalize_text('position_name')}, {normalize_text('title')}) AS distance, title)"
    close_matches = f"""filter(
        transform(array({literals(tracked)}), title -> {match_expr}), match -> match.distance <= {MAX_TITLE_DISTANCE}
    )"""
    return counts.selectExpr("*", f"array_min({close_matches}) AS nearest").selectExpr(
        "* EXCEPT (nearest)",
        "nearest.title AS nearest_title",
        "nearest.distance AS distance",
    )
