"""Email consent filtering and ownership resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterpost.functions.sql import is_in, struct
from rosterpost.operators.clean import normalize_emails
from rosterpost.operators.grouping import aggregate, keep_first, unpivot_slots
from rosterpost.operators.rules import (
    drop_null_keys,
    keep_unless_false,
    suppress_by_consent,
)
from rosterpost.plans.audiences import AUDIENCES, EMAIL_COLUMNS, NAME_COLUMNS, Audience

OWNER_COLUMNS = ("member_id", "job_id", *NAME_COLUMNS, "cell_phone")


def explode_email_candidates(
    df: DataFrame, email_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null email column, with ``columns``, the lowercased ``email`` and its ``slot``."""
    return unpivot_slots(
        normalize_emails(df, email_columns), columns, email_columns, "email"
    )


def resolve_email_owners(
    contacts: DataFrame,
    audience: Audience,
    columns: Sequence[str] = OWNER_COLUMNS,
    **aggregations: str,
) -> DataFrame:
    """Return one row per mailable email, with ``row_no`` and ``columns`` from the row that owns it.

    Home emails take priority over external ones, even across members; ties go to the earlier row.
    Consent is evaluated per row and unknown consent counts as allowed, so an email is kept if any of its
    rows has not opted out. The owner's cell phone is null if that row has a phone opt-out.
    """
    emailable = keep_unless_false(contacts, "email_allowed")
    if "cell_phone" in columns:
        emailable = suppress_by_consent(emailable, {"phone_allowed": ["cell_phone"]})
    candidates = explode_email_candidates(
        emailable, audience.email_columns, ["row_no", *columns]
    )
    owners = keep_first(candidates, ["email"], ["slot", "row_no"], **aggregations)
    return owners.selectExpr("email", "row_no", *columns, *aggregations)


def get_candidates_for_both_lists(contacts: DataFrame) -> DataFrame:
    """Return every email from rows without an email opt-out, with its ``slot`` and the row's owner columns."""
    emailable = suppress_by_consent(
        keep_unless_false(contacts, "email_allowed"), {"phone_allowed": ["cell_phone"]}
    )
    return explode_email_candidates(
        emailable, EMAIL_COLUMNS, ["row_no", *OWNER_COLUMNS]
    )


def resolve_owners_for_both_lists(candidates: DataFrame) -> DataFrame:
    """Return each candidate email with one owner struct per list, null if it is not on that list.

    Ownership follows the same rules as :func:`resolve_email_owners`.
    """
    owner_expr = f"min({struct(['slot', 'row_no', *OWNER_COLUMNS])})"
    aggregations = {
        audience.name: f"{owner_expr} FILTER (WHERE {is_in('slot', audience.slots)})"
        for audience in AUDIENCES
    }
    return aggregate(candidates, ["email"], **aggregations)


def get_first_contact_rows(contacts: DataFrame, **aggregations: str) -> DataFrame:
    """Return ``row_no`` and names from each member's first contact row, plus aggregations over all their rows."""
    member_rows = drop_null_keys(contacts, ["member_id"])
    first_rows = aggregate(
        member_rows,
        ["member_id"],
        first_row="min(struct(row_no, first_name, last_name))",
        **aggregations,
    )
    return first_rows.selectExpr("member_id", "first_row.*", *aggregations)
