"""Change detection between the contacts exports of two runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rosterpost.functions.sql import literal, names_where, struct
from rosterpost.functions.text import email_key, flag, is_false, phone_digits
from rosterpost.operators.clean import Rule
from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate, keep_first
from rosterpost.operators.rules import drop_null_keys
from rosterpost.plans.audiences import AUDIENCES, EMAIL_COLUMNS, NAME_COLUMNS, Audience
from rosterpost.plans.contacts import resolve_email_owners
from rosterpost.plans.lists import OUTPUT_FORMATTERS, finalize

SUBSCRIBER_COLUMNS = ("member_id", *NAME_COLUMNS, "cell_phone")

_RECORD_KEYS = ("member_id", "job_id")
_CONSENT_FLAGS = {"email": "email_allowed", "phone": "phone_allowed"}
# Columns are normalized before comparison so that formatting-only changes are ignored.
_NORMALIZATION_RULES: dict[str, Rule] = {
    **dict.fromkeys(EMAIL_COLUMNS, email_key),
    "cell_phone": phone_digits,
    **dict.fromkeys(_CONSENT_FLAGS.values(), flag),
}
_COMPARED_COLUMNS = (*NAME_COLUMNS, *_NORMALIZATION_RULES)


def diff_by_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rules: Mapping[str, Rule],
) -> DataFrame:
    """Return the keys whose columns differ after normalization by ``rules``.

    Values are returned as structs ``old`` and ``new``, which are null if the key is absent on that side.
    Comparison is null-safe. Most rows are already identical and are filtered out before normalization.
    """

    def build_normalized_struct(side: str) -> str:
        fields = (
            f"{rules.get(column, str)(f'{side}.{column}')} AS {column}"
            for column in columns
        )
        return f"IF({side} IS NULL, NULL, struct({', '.join(fields)})) AS {side}"

    before = old.selectExpr(*keys, f"{struct(columns)} AS old")
    after = new.selectExpr(*keys, f"{struct(columns)} AS new")
    return (
        before.join(after, list(keys), "full")
        .filter("NOT (old <=> new)")
        .selectExpr(
            *keys,
            f"inline(array(struct({build_normalized_struct('old')}, {build_normalized_struct('new')})))",
        )
        .filter("NOT (old <=> new)")
    )


def find_changed_records(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Find added, removed and changed records and their changed columns, using the first row per member and job."""
    old, new = (
        keep_first(drop_null_keys(df, _RECORD_KEYS), _RECORD_KEYS, ["row_no"])
        for df in (prior, current)
    )
    changed_columns = names_where(
        {column: f"NOT (old.{column} <=> new.{column})" for column in _COMPARED_COLUMNS}
    )
    return diff_by_key(
        old, new, _RECORD_KEYS, _COMPARED_COLUMNS, _NORMALIZATION_RULES
    ).selectExpr(
        *_RECORD_KEYS,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"IF(old IS NULL OR new IS NULL, array(), {changed_columns}) AS changed_columns",
    )


def find_consent_changes(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Find members present in both runs who withdrew or restored consent, per channel."""
    snapshots = union_all(
        drop_null_keys(contacts, ["member_id"]).selectExpr(
            "member_id",
            f"{is_current} AS is_current",
            *(
                f"{is_false(column)} AS refuses_{channel}"
                for channel, column in _CONSENT_FLAGS.items()
            ),
        )
        for is_current, contacts in ((False, prior), (True, current))
    )
    consent_structs = (f"""struct(
            {literal(channel)} AS channel,
            bool_or(refuses_{channel}) FILTER (WHERE NOT is_current) AS refused_before,
            bool_or(refuses_{channel}) FILTER (WHERE is_current) AS refuses,
            bool_and(refuses_{channel}) FILTER (WHERE is_current) AS always_refuses
        )""" for channel in _CONSENT_FLAGS)
    return (
        aggregate(
            snapshots, ["member_id"], stances=f"array({', '.join(consent_structs)})"
        )
        .selectExpr("member_id", "inline(stances)")
        .filter("refuses <> refused_before")
        .selectExpr(
            "member_id",
            "channel",
            "IF(refuses, 'withdrawn', 'restored') AS change",
            "refuses AND NOT always_refuses AS mixed",
        )
    )


def get_subscribers(contacts: DataFrame, audience: Audience) -> DataFrame:
    """Return a list's emails with the normalized subscriber fields that the mailing service stores."""
    owners = finalize(
        resolve_email_owners(contacts, audience, SUBSCRIBER_COLUMNS), audience
    )
    return owners.selectExpr(
        f"{literal(audience.name)} AS list_name", "email", *SUBSCRIBER_COLUMNS
    )


def build_upload_actions(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return the emails to add, update or remove on each list. Removals include their previous field values."""

    def build_actions(audience: Audience) -> DataFrame:
        old, new = (
            resolve_email_owners(df, audience, SUBSCRIBER_COLUMNS)
            for df in (prior, current)
        )
        return diff_by_key(
            old, new, ["email"], SUBSCRIBER_COLUMNS, OUTPUT_FORMATTERS
        ).selectExpr(
            f"{literal(audience.name)} AS list_name",
            "email",
            "CASE WHEN old IS NULL THEN 'add' WHEN new IS NULL THEN 'remove' ELSE 'update' END AS action",
            "inline(array(coalesce(new, old)))",
        )

    return union_all(map(build_actions, AUDIENCES))
