"""Steps that filter, flag, mask, deduplicate or order rows."""

from pyspark.sql import DataFrame, SparkSession

from rosterpost.operators import grouping, ordering, rules
from rosterpost.operators.sampling import sample_exact
from rosterpost.plans.addresses import ADDRESS_RECENCY, get_address_versions
from rosterpost.plans.audiences import (
    ADDRESS_COLUMNS,
    EMAIL_COLUMNS,
    NAME_COLUMNS,
    PERSONAL,
    ROLE_FLAGS,
)
from rosterpost.plans.jobs import filter_active_jobs, get_latest_jobs
from rosterpost.plans.lists import PREVIEW_SIZE, SAMPLE_SEED, SAMPLE_SIZE
from rosterpost.plans.members import (
    ROLE_TITLES,
    filter_active_positions,
    filter_tracked_positions,
)
from rosterpost.queries.lists import EXAMPLE_JOB_ID
from rosterpost.sources.exports import Tables

_IDENTITY_COLUMNS = ("row_no", "member_id", *NAME_COLUMNS)


def active_job_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the job rows that are not marked inactive."""
    return filter_active_jobs(Tables(spark, folder).jobs).selectExpr(
        "row_no", "member_id", "job_active"
    )


def active_position_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position rows that are marked active."""
    return filter_active_positions(Tables(spark, folder).positions)


def contacts_with_work_email(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contact rows with a non-null work email."""
    return rules.drop_null_keys(
        Tables(spark, folder).contacts, ["work_email"]
    ).selectExpr(*_IDENTITY_COLUMNS, "work_email")


def site_rows_of_job(
    spark: SparkSession, folder: str, job_id: int = EXAMPLE_JOB_ID
) -> DataFrame:
    """Return all site rows for ``job_id``, including duplicates."""
    return Tables(spark, folder).sites.filter(f"job_id = {int(job_id)}")


def single_title_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each position row with flags for the four roles defined by a single exact title."""
    single_title_roles = {
        flag: titles for flag, titles in ROLE_TITLES.items() if len(titles) == 1
    }
    return rules.flag_values(
        Tables(spark, folder).positions, "position_name", single_title_roles
    )


def officer_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each position row with an ``is_officer`` flag derived from its title."""
    titles = {"is_officer": ROLE_TITLES["is_officer"]}
    return rules.flag_values(Tables(spark, folder).positions, "position_name", titles)


def tracked_position_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active position rows that set at least one role flag."""
    return filter_tracked_positions(Tables(spark, folder).positions)


def roles_ever_held(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate role flags by member across current and past positions."""
    flagged_df = rules.flag_values(
        Tables(spark, folder).positions, "position_name", ROLE_TITLES
    )
    return grouping.rollup_flags(flagged_df, "member_id", ROLE_FLAGS)


def consented_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contact row's emails and phone, blanked where that row opts out."""
    columns_by_consent_flag = {
        "email_allowed": EMAIL_COLUMNS,
        "phone_allowed": ["cell_phone"],
    }
    consented_df = rules.suppress_by_consent(
        Tables(spark, folder).contacts, columns_by_consent_flag
    )
    return consented_df.selectExpr("row_no", *EMAIL_COLUMNS, "cell_phone")


def mailable_address_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all members' address rows, blanked for mail opt-outs and bad addresses."""
    return get_address_versions(Tables(spark, folder).addresses).selectExpr(
        "row_no", "member_id", *ADDRESS_COLUMNS
    )


def personal_email_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the contacts export to one row per home (slot 0) or external (slot 1) email."""
    return grouping.unpivot_slots(
        Tables(spark, folder).contacts, ["row_no"], PERSONAL.email_columns, "email"
    )


def distinct_contract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the contracts export."""
    return Tables(spark, folder).contracts.distinct()


def known_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct member ids in the contacts export."""
    return grouping.distinct_keys(Tables(spark, folder).contacts, "member_id")


def first_contact_per_member(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names from each member's first contact row."""
    member_contacts = rules.drop_null_keys(
        Tables(spark, folder).contacts, ["member_id"]
    )
    return grouping.keep_first(
        member_contacts.selectExpr(*_IDENTITY_COLUMNS), ["member_id"], ["row_no"]
    )


def latest_job_per_member(spark: SparkSession, folder: str) -> DataFrame:
    """Return the member type and type date from each member's latest job, whether active or not."""
    return get_latest_jobs(Tables(spark, folder).jobs, ["member_type", "type_date"])


def addresses_by_update_time(spark: SparkSession, folder: str) -> DataFrame:
    """Number all members' address rows by update time, with nulls last."""
    versions = get_address_versions(Tables(spark, folder).addresses).selectExpr(
        *ADDRESS_RECENCY
    )
    return ordering.number_rows(versions, ADDRESS_RECENCY, "position")


def first_contacts(
    spark: SparkSession, folder: str, n: int = PREVIEW_SIZE
) -> DataFrame:
    """Return the first ``n`` rows of the contacts export."""
    return ordering.first_rows(
        Tables(spark, folder).contacts.selectExpr(*_IDENTITY_COLUMNS), ["row_no"], n
    )


def sampled_contacts(
    spark: SparkSession, folder: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a random sample of ``n`` rows from the contacts export."""
    return sample_exact(Tables(spark, folder).contacts, n, ["row_no"], seed)
