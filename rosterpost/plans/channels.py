"""Outputs for channels other than email: do-not-contact, SMS and postal mail."""

from pyspark.sql import DataFrame

from rosterpost.functions.text import (
    email_key,
    is_false,
    phone_digits,
    street_key,
    zip_key,
)
from rosterpost.operators.clean import normalize_names, normalize_phones
from rosterpost.operators.grouping import aggregate, keep_first
from rosterpost.operators.rules import (
    drop_null_keys,
    drop_computed_nulls,
    keep_unless_false,
)
from rosterpost.plans.addresses import latest_addresses
from rosterpost.plans.audiences import ADDRESS_COLUMNS, EMAIL_COLUMNS, NAME_COLUMNS


def find_opted_out_contacts(contacts: DataFrame) -> DataFrame:
    """Find emails and phone numbers opted out on any row, and flag those that another row allows."""
    consent = normalize_phones(contacts, ["cell_phone"]).selectExpr(
        "*",
        f"{is_false('email_allowed')} AS refuses_email",
        f"{is_false('phone_allowed')} AS refuses_phone",
    )
    stack_rows = [
        f"'email', {email_key(column)}, refuses_email" for column in EMAIL_COLUMNS
    ]
    stack_rows.append("'phone', cell_phone, refuses_phone")
    unpivoted = consent.selectExpr(
        "member_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (channel, contact, refuses)",
    )
    consent_summary = aggregate(
        drop_null_keys(unpivoted, ["contact"]),
        ["channel", "contact"],
        n_members="count(DISTINCT IF(refuses, member_id, NULL))",
        also_allowed="bool_or(NOT refuses)",
        is_refused="bool_or(refuses)",
    )
    return consent_summary.filter("is_refused").drop("is_refused")


def resolve_phone_owners(
    contacts: DataFrame, columns: list[str], **aggregations: str
) -> DataFrame:
    """Return one row per textable number, with ``columns`` from its first row without a phone opt-out."""
    phones = keep_unless_false(contacts, "phone_allowed").selectExpr(
        f"{phone_digits('cell_phone')} AS phone_digits", "row_no", *columns
    )
    return keep_first(
        drop_computed_nulls(phones, "phone_digits"),
        ["phone_digits"],
        ["row_no"],
        **aggregations,
    )


def get_textable_numbers(contacts: DataFrame) -> DataFrame:
    """Return each textable number with its owner's name and the count of members who share it."""
    owners = resolve_phone_owners(
        contacts, ["member_id", *NAME_COLUMNS], n_members="count(DISTINCT member_id)"
    )
    return normalize_names(owners.drop("row_no"), NAME_COLUMNS)


def build_households(addresses: DataFrame) -> DataFrame:
    """Deduplicate mailable addresses by street and ZIP code, keeping the spelling from the lowest member ID."""
    with_keys = latest_addresses(addresses).selectExpr(
        "*", f"{street_key('street')} AS street_key", f"{zip_key('zip')} AS zip_key"
    )
    keys = ["street_key", "zip_key"]
    mailable = with_keys.filter("street_key <> '' AND zip_key IS NOT NULL")
    households = keep_first(mailable, keys, ["member_id"], n_members="count(*)")
    return households.selectExpr(*keys, "n_members", "member_id", *ADDRESS_COLUMNS)
