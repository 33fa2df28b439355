"""Compute each email's membership and owner on both lists with one scan and one shuffle.

Owners match those from :func:`rosterpost.plans.contacts.resolve_email_owners`. Keeping only their ids
lets Spark use hash aggregation instead of sort aggregation, and suits any report that needs only ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterpost.functions.sql import literal
from rosterpost.functions.text import email_key, is_false
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.rules import drop_null_keys
from rosterpost.plans.audiences import AUDIENCES, EMAIL_COLUMNS

_MEMBER_KEYS = ("member_id",)


def explode_email_occurrences(contacts: DataFrame) -> DataFrame:
    """Explode contacts into one row per populated email column, indexed by ``slot``.

    Opted-out rows are included and flagged by ``refuses``.
    """
    emails = f"array({', '.join(map(email_key, EMAIL_COLUMNS))}) AS emails"
    df = contacts.selectExpr(
        "row_no",
        "member_id",
        "job_id",
        f"{is_false('email_allowed')} AS refuses",
        emails,
    )
    occurrences = drop_null_keys(
        df.selectExpr("*", "posexplode_outer(emails) AS (slot, email)"), ["email"]
    )
    return occurrences.selectExpr(
        "* EXCEPT (emails)", "array_position(emails, email) > slot AS is_first_in_row"
    )


def build_email_registry(
    contacts: DataFrame, ids: Sequence[str] = _MEMBER_KEYS, **measures: str
) -> DataFrame:
    """Build one row per email with ``on_<list>`` flags and the owning row's ``<list>_<id>`` columns.

    ``measures`` are additional aggregate expressions evaluated over the email's occurrences.
    """
    agg_exprs = {}
    for audience in AUDIENCES:
        conditions = [f"NOT refuses AND slot = {slot}" for slot in audience.slots]
        agg_exprs[f"on_{audience.name}"] = " OR ".join(
            f"bool_or({cond})" for cond in conditions
        )
        for column in ids:
            cases = (
                f"WHEN bool_or({cond}) THEN min_by({column}, row_no) FILTER (WHERE {cond})"
                for cond in conditions
            )
            agg_exprs[f"{audience.name}_{column}"] = f"CASE {' '.join(cases)} END"
    return aggregate(
        explode_email_occurrences(contacts), ["email"], **agg_exprs, **measures
    )


def explode_by_list(
    registry: DataFrame, ids: Sequence[str] = _MEMBER_KEYS
) -> DataFrame:
    """Explode the registry into one row per list an email is on, adding ``list_name`` and that list's owner ids."""
    stack_args = (
        ", ".join(
            [
                literal(audience.name),
                f"on_{audience.name}",
                *(f"{audience.name}_{column}" for column in ids),
            ]
        )
        for audience in AUDIENCES
    )
    stack_expr = f"stack({len(AUDIENCES)}, {', '.join(stack_args)}) AS (list_name, is_listed, {', '.join(ids)})"
    return registry.selectExpr("*", stack_expr).filter("is_listed")


def get_listed_emails(
    contacts: DataFrame, ids: Sequence[str] = _MEMBER_KEYS
) -> DataFrame:
    """Return ``list_name``, ``email`` and the owner ids for every email on each list."""
    return explode_by_list(build_email_registry(contacts, ids), ids).selectExpr(
        "list_name", "email", *ids
    )
