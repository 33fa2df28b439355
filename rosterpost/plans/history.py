"""Change history of addresses and membership types.

Timestamps have second precision and rows are deduplicated by member and timestamp, so a member has at
most 86,400 rows per day. Partitioning by day first therefore bounds every window, even for a catch-all member id.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from rosterpost.operators.grouping import aggregate, keep_latest
from rosterpost.operators.lookup import CodeMaps
from rosterpost.operators.ordering import collapse_periods, with_previous
from rosterpost.operators.rules import drop_null_keys, drop_computed_nulls
from rosterpost.plans.addresses import get_address_versions
from rosterpost.plans.audiences import ADDRESS_COLUMNS
from rosterpost.plans.jobs import JOB_RECENCY, with_type_time
from rosterpost.plans.quality import AS_OF


def _deduplicate_by_timestamp(
    df: DataFrame, timestamp_column: str, columns: tuple[str, ...]
) -> DataFrame:
    """Keep the last row for each member and timestamp, dropping rows with a null timestamp."""
    timestamped = drop_computed_nulls(
        df.selectExpr("member_id", timestamp_column, "row_no", *columns),
        timestamp_column,
    )
    return keep_latest(timestamped, ["member_id", timestamp_column], ["row_no"]).drop(
        "row_no"
    )


def build_address_periods(addresses: DataFrame) -> DataFrame:
    """Collapse each member's address versions into validity periods. Suppressed periods have a null address."""
    versions = _deduplicate_by_timestamp(
        get_address_versions(addresses), "updated_time", ADDRESS_COLUMNS
    )
    return collapse_periods(
        versions,
        "member_id",
        "updated_time",
        ADDRESS_COLUMNS,
        span="date(updated_time)",
    )


def count_type_transitions(jobs: DataFrame, codes: CodeMaps) -> DataFrame:
    """Count member type transitions and distinct members by year, previous type and new type."""
    recoded = drop_null_keys(
        codes.recode(jobs, "member_type", "member_type"), ["member_id", "member_type"]
    )
    type_history = _deduplicate_by_timestamp(
        with_type_time(recoded), "type_time", ("member_type",)
    )
    transitions = (
        with_previous(
            type_history,
            "member_id",
            ["type_time"],
            ["member_type"],
            spans=["date(type_time)"],
        )
        .filter("previous.member_type <> member_type")
        .selectExpr(
            "member_id",
            "year(type_time) AS move_year",
            "previous.member_type AS from_type",
            "member_type AS to_type",
        )
    )
    return aggregate(
        transitions,
        ["move_year", "from_type", "to_type"],
        n_moves="count(*)",
        n_members="count(DISTINCT member_id)",
    )


def compute_monthly_headcounts(
    jobs: DataFrame, codes: CodeMaps, as_of: date = AS_OF
) -> DataFrame:
    """Count members by local and member type for each month before ``as_of``, using their latest job at the time.

    To avoid cross-joining members with months, each change emits +1 for the new group and -1 for the
    previous one. Only the groups' running totals are forward-filled until their next change.
    """
    timestamped = drop_computed_nulls(
        with_type_time(drop_null_keys(jobs, ["member_id"])), "type_time"
    )
    recoded = codes.recode(
        timestamped.filter(f"date(type_time) < DATE '{as_of}'"),
        "member_type",
        "member_type",
    )
    month_expr = "12 * year(type_time) + month(type_time) - 1 AS month"
    states = recoded.selectExpr(
        "member_id", month_expr, *JOB_RECENCY, "(local_code, member_type) AS state"
    )
    monthly_states = keep_latest(
        states, ["member_id", "month"], JOB_RECENCY
    ).selectExpr(
        "month",
        "state",
        "lag(state) OVER (PARTITION BY member_id ORDER BY month) AS previous",
    )
    deltas = monthly_states.selectExpr(
        "month", "stack(2, state, 1, previous, -1) AS (state, change)"
    )

    last_day = as_of - timedelta(days=1)
    window = "OVER (PARTITION BY state ORDER BY month)"
    totals = aggregate(
        drop_null_keys(deltas, ["state"]), ["state", "month"], change="sum(change)"
    ).selectExpr(
        "state.*",
        "month AS first_month",
        f"coalesce(lead(month) {window}, {12 * last_day.year + last_day.month}) - 1 AS last_month",
        f"sum(change) {window} AS n_members",
    )
    headcounts = totals.filter("n_members > 0").selectExpr(
        "*", "explode(sequence(first_month, last_month)) AS month"
    )
    return headcounts.selectExpr(
        "last_day(make_date(int(month DIV 12), month % 12 + 1, 1)) AS month_end",
        "local_code",
        "member_type",
        "n_members",
        "n_members / sum(n_members) OVER (PARTITION BY month, local_code) AS local_share",
    )
