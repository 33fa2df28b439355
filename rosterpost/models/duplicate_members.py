"""Predict whether two member records refer to the same person, using clerical review decisions as labels."""

from pyspark.sql import DataFrame

from rosterpost.functions.text import normalize_text, phone_digits, street_key, zip_key
from rosterpost.models.training import add_score, assign_split
from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich, join_many_to_many, filter_by_keys
from rosterpost.plans.audiences import EMAIL_COLUMNS, NAME_COLUMNS
from rosterpost.plans.contacts import get_first_contact_rows
from rosterpost.plans.duplicates import MAX_NAME_DISTANCE, PLACEHOLDER_BIRTH_DATE
from rosterpost.plans.jobs import get_birth_dates
from rosterpost.plans.members import join_by_member
from rosterpost.workspace import materialize

_CONTACT_TYPES = ("emails", "phones", "homes")


def _member_contact_values(
    member_ids: DataFrame, contacts: DataFrame, jobs: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return distinct ``(member_id, kind, value)`` rows for the given members' emails, phones and addresses."""
    emails = [f"'emails', {normalize_text(column)}" for column in EMAIL_COLUMNS]
    sources = (
        (contacts, [*emails, f"'phones', {phone_digits('cell_phone')}"]),
        (jobs, emails),
        (
            addresses,
            [f"'homes', concat({street_key('street')}, '\\n', {zip_key('zip')})"],
        ),
    )
    contact_values = union_all(
        df.selectExpr(
            "member_id", f"stack({len(entries)}, {', '.join(entries)}) AS (kind, value)"
        )
        for df, entries in sources
    )
    return materialize(
        enrich(
            contact_values.filter("value <> ''").distinct(),
            member_ids.distinct(),
            ["member_id"],
            "left_semi",
        )
    )


def _build_profiles(
    member_ids: DataFrame,
    contact_values: DataFrame,
    contacts: DataFrame,
    jobs: DataFrame,
) -> DataFrame:
    """Build a ``profile`` struct for each given member: names, birth date and value counts per contact type."""
    counts = aggregate(
        contact_values,
        ["member_id"],
        **{kind: f"count_if(kind = '{kind}')" for kind in _CONTACT_TYPES},
    )
    details = (
        filter_by_keys(source, member_ids, "member_id")
        for source in (get_first_contact_rows(contacts), get_birth_dates(jobs))
    )
    members = join_by_member(member_ids.distinct(), counts, *details)
    names = ", ".join(
        f"nullif({normalize_text(name)}, '') AS {name}" for name in NAME_COLUMNS
    )
    birth_date = f"string(nullif(birth_day, {PLACEHOLDER_BIRTH_DATE})) AS birth_day"
    return members.selectExpr(
        "member_id",
        f"struct({names}, {birth_date}, {', '.join(_CONTACT_TYPES)}) AS profile",
    )


def _shared_contact_types(pairs: DataFrame, contact_values: DataFrame) -> DataFrame:
    """Return, per pair, the contact types for which both members share a value.

    Only the member with fewer values is expanded, so a catch-all record with many values does not
    increase the join fan-out.
    """
    stack_args = ", ".join(f"'{kind}', a.{kind}, b.{kind}" for kind in _CONTACT_TYPES)
    by_kind = pairs.selectExpr(
        "member_a",
        "member_b",
        f"stack({len(_CONTACT_TYPES)}, {stack_args}) AS (kind, n_a, n_b)",
    )
    lookup_keys = by_kind.filter("n_a > 0 AND n_b > 0").selectExpr(
        "member_a",
        "member_b",
        "kind",
        "IF(n_a <= n_b, member_a, member_b) AS member_id",
        "IF(n_a <= n_b, member_b, member_a) AS partner",
    )
    expanded = join_many_to_many(
        lookup_keys.distinct(), contact_values, ["member_id", "kind"]
    )
    shared = expanded.join(
        contact_values.withColumnRenamed("member_id", "partner"),
        ["partner", "kind", "value"],
        "left_semi",
    )
    return aggregate(shared, ["member_a", "member_b"], shared="collect_set(kind)")


def _similarity_level(field: str) -> str:
    return f"""CASE WHEN a.{field} = b.{field} THEN 'same'
        WHEN levenshtein(a.{field}, b.{field}) <= {MAX_NAME_DISTANCE} THEN 'close'
        WHEN a.{field} <> b.{field} THEN 'different'
        ELSE 'unknown' END"""


def _overlap_level(kind: str) -> str:
    return f"""CASE WHEN array_contains(shared, '{kind}') THEN 'shared'
        WHEN a.{kind} > 0 AND b.{kind} > 0 THEN 'different'
        ELSE 'unknown' END"""


_COMPARISON_FEATURES = {
    field: _similarity_level(field) for field in (*NAME_COLUMNS, "birth_day")
}
_COMPARISON_FEATURES |= {kind: _overlap_level(kind) for kind in _CONTACT_TYPES}


def compare_pairs(
    reviews: DataFrame, contacts: DataFrame, jobs: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Add symmetric comparison features to each review for names, birth dates, emails, phones and addresses."""
    member_ids = reviews.selectExpr("stack(2, member_a, member_b) AS member_id")
    contact_values = _member_contact_values(member_ids, contacts, jobs, addresses)
    profiles = _build_profiles(member_ids, contact_values, contacts, jobs)
    pairs = reviews
    for side in ("a", "b"):
        pairs = enrich(pairs, profiles.toDF(f"member_{side}", side), [f"member_{side}"])
    pairs = materialize(pairs)
    return enrich(
        pairs, _shared_contact_types(pairs, contact_values), ["member_a", "member_b"]
    ).selectExpr(
        *reviews.columns,
        *(
            f"{comparison} AS {field}"
            for field, comparison in _COMPARISON_FEATURES.items()
        ),
    )


def score_pairs(
    reviews: DataFrame, contacts: DataFrame, jobs: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return each candidate duplicate pair with its match ``score``."""
    dataset = compare_pairs(reviews, contacts, jobs, addresses).selectExpr(
        "review_id",
        "member_a",
        "member_b",
        assign_split("review_id", "same_person"),
        "same_person",
        *_COMPARISON_FEATURES,
    )
    return add_score(dataset, "same_person", list(_COMPARISON_FEATURES)).drop(
        *_COMPARISON_FEATURES
    )
