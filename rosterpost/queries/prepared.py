"""Queries that clean each export and reduce it to the grain used by the mailing lists."""

from pyspark.sql import DataFrame, SparkSession

from rosterpost.operators import clean
from rosterpost.plans.addresses import latest_addresses, get_work_sites
from rosterpost.plans.audiences import (
    ADDRESS_COLUMNS,
    DATE_COLUMNS,
    NAME_COLUMNS,
    PERSONAL,
    WORK,
)
from rosterpost.plans.contacts import resolve_email_owners
from rosterpost.plans.contracts import with_contract_code
from rosterpost.plans.jobs import with_job_codes, get_jobs_by_email, number_by_type_date
from rosterpost.plans.members import get_enrolled_members, build_role_flags
from rosterpost.sources.exports import Tables


def personal_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mailable personal email with its owner."""
    return resolve_email_owners(Tables(spark, folder).contacts, PERSONAL)


def work_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mailable work email with its owner."""
    return resolve_email_owners(Tables(spark, folder).contacts, WORK)


def coded_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job row with its contract code, member type initials and integer employee number."""
    tables = Tables(spark, folder)
    return with_job_codes(tables.jobs, tables.codes).selectExpr(
        "row_no",
        "member_id",
        "unit_code",
        "contract_code",
        "member_type",
        "employee_no",
    )


def personal_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first active job for each personal email."""
    tables = Tables(spark, folder)
    return get_jobs_by_email(tables.jobs, tables.codes, PERSONAL)


def work_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest active job for each work email."""
    tables = Tables(spark, folder)
    return get_jobs_by_email(tables.jobs, tables.codes, WORK)


def jobs_by_type_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return all active jobs, numbered in order of member type start date."""
    return number_by_type_date(Tables(spark, folder).jobs)


def member_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five role flags for each member with a tracked, active position."""
    return build_role_flags(Tables(spark, folder).positions)


def program_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the members enrolled in the giving program."""
    return get_enrolled_members(Tables(spark, folder).enrolments)


def home_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's latest home address, blanked for mail opt-outs and bad addresses."""
    return latest_addresses(
        Tables(spark, folder).addresses, ["row_no", *ADDRESS_COLUMNS]
    )


def work_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct work addresses for each job."""
    return get_work_sites(Tables(spark, folder).sites)


def member_contract_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the member id and short contract code for each row of the contracts export."""
    tables = Tables(spark, folder)
    return with_contract_code(tables.contracts, tables.codes).selectExpr(
        "member_id", "contract_code"
    )


def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each contact row's names to the capitalization used in the mailing lists."""
    names = Tables(spark, folder).contacts.selectExpr(
        "row_no", "member_id", *NAME_COLUMNS
    )
    return clean.normalize_names(names, NAME_COLUMNS)


def standardize_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contact row's cell phone as an 11-digit string and as the bigint used in the mailing lists."""
    return clean.normalize_phones(
        Tables(spark, folder).contacts, ["cell_phone"]
    ).selectExpr(
        "row_no",
        "member_id",
        "cell_phone AS phone_digits",
        "bigint(cell_phone) AS cell_phone",
    )


def standardize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Format each job row's dates as month-day-year, leaving unparseable dates blank."""
    dates = Tables(spark, folder).jobs.selectExpr("row_no", "member_id", *DATE_COLUMNS)
    return clean.standardize_dates(dates, DATE_COLUMNS)
