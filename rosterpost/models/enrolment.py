"""Predict the probability that a member is enrolled in the giving program."""

from datetime import date

from pyspark.sql import DataFrame

from rosterpost.functions.text import normalize_text, is_false, is_true
from rosterpost.models.training import add_score, assign_split
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.rules import drop_null_keys
from rosterpost.plans.jobs import get_birth_dates, get_latest_jobs
from rosterpost.plans.members import get_enrolled_members, join_by_member
from rosterpost.plans.quality import AS_OF
from rosterpost.sources.exports import Exports

_TEXT_BUCKETS = 256


def _hash_bucket(text: str) -> str:
    """Return a SQL expression that hashes free text into a fixed number of categorical buckets."""
    return f"string(pmod(hash({normalize_text(text)}), {_TEXT_BUCKETS}))"


def score_members(exports: Exports, as_of: date = AS_OF) -> DataFrame:
    """Return each member's ``score``, based on age, latest member type and dues card, offices held and consent."""
    consent = aggregate(
        drop_null_keys(exports.contacts, ["member_id"]),
        ["member_id"],
        refuses_email=f"bool_or({is_false('email_allowed')})",
        refuses_phone=f"bool_or({is_false('phone_allowed')})",
    )
    members = join_by_member(
        consent,
        get_latest_jobs(exports.jobs, ["member_type", "mod_card"]),
        get_birth_dates(exports.jobs),
        aggregate(
            exports.positions,
            ["member_id"],
            in_office=f"bool_or({is_true('position_active')})",
        ),
        get_enrolled_members(exports.enrolments),
    )
    age = f"({as_of.year} - year(birth_day))"
    features = {
        "decade": f"IF({age} BETWEEN 10 AND 99, string({age} DIV 10), 'unknown')",
        "member_type": _hash_bucket("member_type"),
        "dues_card": _hash_bucket("mod_card"),
        "office": "CASE in_office WHEN true THEN 'current' WHEN false THEN 'former' ELSE 'never' END",
        "refuses_email": "refuses_email",
        "refuses_phone": "refuses_phone",
    }
    enrolled = "in_program IS NOT NULL"
    dataset = members.selectExpr(
        "member_id",
        assign_split("member_id", enrolled),
        f"{enrolled} AS enrolled",
        *(f"{expr} AS {name}" for name, expr in features.items()),
    )
    return add_score(dataset, "enrolled", list(features)).drop(*features)
