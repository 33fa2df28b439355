"""Steps that look up codes and join the prepared tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterpost.operators.clean import fill_defaults
from rosterpost.operators.columns import keep_columns
from rosterpost.operators.joins import enrich, join_many_to_many
from rosterpost.plans.addresses import latest_addresses, get_work_sites
from rosterpost.plans.audiences import PERSONAL, WORK
from rosterpost.plans.contacts import resolve_email_owners
from rosterpost.plans.contracts import with_contract_code
from rosterpost.plans.jobs import get_jobs_by_email
from rosterpost.plans.lists import ListParts, finalize
from rosterpost.plans.members import get_enrolled_members
from rosterpost.sources.exports import Tables


def unit_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the contract code for each job row's bargaining unit."""
    tables = Tables(spark, folder)
    return tables.codes.lookup(
        tables.jobs.selectExpr("row_no", "unit_code"),
        "unit",
        "unit_code",
        "contract_code",
    )


def member_type_initials(spark: SparkSession, folder: str) -> DataFrame:
    """Map each job row's member type to its initials."""
    tables = Tables(spark, folder)
    return tables.codes.recode(
        tables.jobs.selectExpr("row_no", "member_type"), "member_type", "member_type"
    )


def named_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract row with its name and mapped contract code."""
    tables = Tables(spark, folder)
    return with_contract_code(tables.contracts, tables.codes)


def contacts_in_program(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each contact row with ``Y`` if the member is enrolled in the giving program, otherwise ``N``."""
    tables = Tables(spark, folder)
    contacts = tables.contacts.selectExpr("row_no", "member_id")
    return fill_defaults(
        enrich(contacts, get_enrolled_members(tables.enrolments), ["member_id"]),
        ["in_program"],
        "N",
    )


def work_emails_with_home_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each work email with its owner's home address."""
    tables = Tables(spark, folder)
    owners = resolve_email_owners(tables.contacts, WORK, ["member_id"])
    return enrich(owners, latest_addresses(tables.addresses), ["member_id"])


def personal_emails_with_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the personal emails to jobs on ``email``."""
    tables = Tables(spark, folder)
    owners = resolve_email_owners(tables.contacts, PERSONAL, ["member_id"]).drop(
        "row_no"
    )
    return owners.join(
        get_jobs_by_email(tables.jobs, tables.codes, PERSONAL), "email", "left"
    )


def work_emails_with_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the work emails to sites on ``job_id``, producing one row per email and work address."""
    tables = Tables(spark, folder)
    return join_many_to_many(
        resolve_email_owners(tables.contacts, WORK, ["job_id"]),
        get_work_sites(tables.sites),
        ["job_id"],
        "left",
    )


def joined_work_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the work emails joined to all five tables, before value cleaning."""
    tables = Tables(spark, folder)
    return keep_columns(
        ListParts.prepare(tables, tables.codes, [WORK]).base_rows(WORK),
        WORK.base_columns,
    )


def cleaned_personal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned personal list before the join to work emails fans out its rows."""
    tables = Tables(spark, folder)
    base_df = ListParts.prepare(tables, tables.codes, [PERSONAL]).base_rows(PERSONAL)
    return keep_columns(finalize(base_df, PERSONAL), PERSONAL.base_columns)


def personal_and_work_emails(spark: SparkSession, folder: str) -> DataFrame:
    """The pair of emails in each row of the personal list."""
    tables = Tables(spark, folder)
    pairs = ListParts.prepare(tables, tables.codes, audiences=[]).email_pairs(PERSONAL)
    return pairs.selectExpr("member_id", "email", "other_email")
