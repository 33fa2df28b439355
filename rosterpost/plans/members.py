"""Member role flags and enrolment in the giving program."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from rosterpost.operators.clean import encode_flags
from rosterpost.operators.grouping import distinct_keys, rollup_flags
from rosterpost.operators.rules import flag_values, keep_any, keep_if_true

RoleTitles = Mapping[str, Sequence[str]]

# Position titles that set each role flag. Spellings must match the membership database exactly.
ROLE_TITLES: RoleTitles = {
    "is_president": ("Local President",),
    "is_board_member": ("Local Executive Board Member",),
    "is_delegate": ("Policy Committee Delegate",),
    "is_steward": ("Steward",),
    "is_officer": (
        "Local President",
        "Local Vice-President",
        "Local 1st Vice-President",
        "Local 2nd Vice-President",
        "Local Executive Vice President",
        "Local Secretary",
        "Local Secretary-Treasurer",
        "Local Recording Secretary",
        "Local Corresponding Secreatary",
        "Local Treasurer",
    ),
}


def join_by_member(members: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left-join tables that each have one row per member."""
    return reduce(
        lambda acc, table: acc.join(table, "member_id", "left"), tables, members
    )


def filter_active_positions(positions: DataFrame) -> DataFrame:
    """Return positions that are explicitly marked active."""
    return keep_if_true(positions, "position_active")


def filter_tracked_positions(
    positions: DataFrame, titles: RoleTitles = ROLE_TITLES
) -> DataFrame:
    """Return active positions that map to a role, with one boolean column per role."""
    return keep_any(
        flag_values(filter_active_positions(positions), "position_name", titles), titles
    )


def build_role_flags(
    positions: DataFrame, titles: RoleTitles = ROLE_TITLES
) -> DataFrame:
    """Return one row per member who holds a role, with ``Y`` or null for each role."""
    return encode_flags(
        rollup_flags(
            filter_tracked_positions(positions, titles), "member_id", list(titles)
        ),
        titles,
    )


def get_enrolled_members(enrolments: DataFrame) -> DataFrame:
    """Return one row per member in the enrolments export. Any row counts as enrolled, regardless of its values."""
    return distinct_keys(enrolments, "member_id").selectExpr(
        "member_id", "'Y' AS in_program"
    )
