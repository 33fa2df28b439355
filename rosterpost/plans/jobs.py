"""Apply code mappings to job rows and select one job per email or member."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterpost.functions.dates import parse_time
from rosterpost.functions.sql import is_in, struct
from rosterpost.operators.clean import coerce_integers
from rosterpost.operators.columns import set_columns
from rosterpost.operators.grouping import aggregate, keep_first, keep_latest
from rosterpost.operators.lookup import CodeMaps
from rosterpost.operators.ordering import number_rows
from rosterpost.operators.rules import drop_null_keys, keep_unless_false
from rosterpost.plans.audiences import Audience
from rosterpost.plans.contacts import explode_email_candidates

JOB_DETAILS = (
    "birth_date",
    "affiliate_id",
    "local_code",
    "employee_no",
    "member_type",
    "type_date",
    "agency_code",
    "job_class_code",
    "mod_card",
    "agency_name",
    "unit_code",
    "building_name",
    "contract_code",
    "job_active",
)

# The latest job is the one with the latest parseable type date. Ties go to the higher row number.
JOB_RECENCY = ("type_time", "row_no")


def filter_active_jobs(jobs: DataFrame) -> DataFrame:
    """Return jobs that are not explicitly marked inactive."""
    return keep_unless_false(jobs, "job_active")


def with_type_time(jobs: DataFrame) -> DataFrame:
    """Add ``type_time``, the member type's start timestamp, or null if the date cannot be parsed."""
    return set_columns(jobs, type_time=parse_time("type_date"))


def with_job_codes(jobs: DataFrame, codes: CodeMaps) -> DataFrame:
    """Look up ``contract_code`` by unit, recode the member type and coerce the employee number to an integer."""
    enriched = codes.lookup(jobs, "unit", "unit_code", into="contract_code")
    return coerce_integers(
        codes.recode(enriched, "member_type", "member_type"), ["employee_no"]
    )


def select_job_per_email(
    jobs: DataFrame, audience: Audience, columns: Sequence[str]
) -> DataFrame:
    """Select one active job per email, with ``row_no`` and the raw export values of ``columns``."""
    required_columns = [
        "row_no",
        *columns,
        *(["type_date"] if audience.takes_latest_job else []),
    ]
    candidates = explode_email_candidates(
        filter_active_jobs(jobs),
        audience.email_columns,
        list(dict.fromkeys(required_columns)),
    )
    if audience.takes_latest_job:
        selected = keep_latest(with_type_time(candidates), ["email"], JOB_RECENCY)
    else:
        selected = keep_first(candidates, ["email"], ["slot", "row_no"])
    return selected.selectExpr("email", "row_no", *columns)


def get_jobs_by_email(
    jobs: DataFrame,
    codes: CodeMaps,
    audience: Audience,
    columns: Sequence[str] = JOB_DETAILS,
) -> DataFrame:
    """Return each email's job with its codes mapped. Mapping runs after deduplication to skip discarded rows."""
    selected = select_job_per_email(
        jobs, audience, [column for column in columns if column != "contract_code"]
    )
    return with_job_codes(selected, codes).selectExpr("email", "row_no", *columns)


def _get_email_columns(audiences: Sequence[Audience]) -> list[str]:
    return [column for audience in audiences for column in audience.email_columns]


def explode_job_candidates(
    jobs: DataFrame, audiences: Sequence[Audience], columns: Sequence[str]
) -> DataFrame:
    """Explode each active job into one row per email for the given audiences, with its ``slot`` and ``columns``."""
    return explode_email_candidates(
        filter_active_jobs(jobs),
        _get_email_columns(audiences),
        list(dict.fromkeys(["row_no", "type_date", *columns])),
    )


def select_jobs_per_audience(
    candidates: DataFrame, audiences: Sequence[Audience], columns: Sequence[str]
) -> DataFrame:
    """Aggregate the output of :func:`explode_job_candidates` by email, with a ``<list>_job`` struct per audience.

    The struct holds the job that :func:`select_job_per_email` would select, or null if there is none.
    """
    email_columns = _get_email_columns(audiences)
    latest = f"max({struct([*JOB_RECENCY, *columns])})"
    first = f"min({struct(['slot', 'row_no', *columns])})"
    aggregations = {}
    for audience in audiences:
        slot_filter = is_in("slot", map(email_columns.index, audience.email_columns))
        aggregations[f"{audience.name}_job"] = (
            f"{latest if audience.takes_latest_job else first} FILTER (WHERE {slot_filter})"
        )
    return aggregate(with_type_time(candidates), ["email"], **aggregations)


def get_latest_jobs(jobs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each member's latest job, whether active or not."""
    member_jobs = with_type_time(drop_null_keys(jobs, ["member_id"]))
    latest = keep_latest(
        member_jobs.selectExpr("member_id", *JOB_RECENCY, *columns),
        ["member_id"],
        JOB_RECENCY,
    )
    return latest.drop(*JOB_RECENCY)


def get_current_jobs(jobs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each member's latest active job."""
    return get_latest_jobs(filter_active_jobs(jobs), columns)


def get_birth_dates(jobs: DataFrame) -> DataFrame:
    """Return each member's ``birth_day`` from their first job row with a parseable birth date, active or not."""
    parsed = drop_null_keys(jobs, ["member_id"]).selectExpr(
        "member_id", "row_no", f"date({parse_time('birth_date')}) AS day"
    )
    return aggregate(
        parsed,
        ["member_id"],
        birth_day="min_by(day, row_no) FILTER (WHERE day IS NOT NULL)",
    )


def number_by_type_date(jobs: DataFrame) -> DataFrame:
    """Assign each active job a global ``position`` ordered by type date, with unparseable dates last."""
    timestamped = with_type_time(filter_active_jobs(jobs)).selectExpr(
        "member_id", *JOB_RECENCY
    )
    numbered = number_rows(timestamped, JOB_RECENCY, "position")
    return numbered.selectExpr("row_no", "position", "member_id", "type_time")
