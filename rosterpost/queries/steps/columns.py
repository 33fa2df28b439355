"""Steps that select, add, validate, rename or cast columns."""

from pyspark.sql import DataFrame, SparkSession

from rosterpost.operators import columns
from rosterpost.operators.clean import normalize_phones
from rosterpost.operators.profile import profile_fill
from rosterpost.plans.addresses import latest_addresses
from rosterpost.plans.audiences import EMAIL_COLUMNS, WORK
from rosterpost.plans.lists import ListParts, finalize
from rosterpost.plans.publishing import publish_table
from rosterpost.sources.exports import Tables
from rosterpost.sources.layouts import CONTACTS
from rosterpost.sources.releases import open_releases


def validated_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw contacts. If any file lacks columns, fail and list them all rather than read them as null."""
    return Tables(spark, folder).stored(CONTACTS)


def job_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Select the local, employer and unit of each job row."""
    return columns.keep_columns(
        Tables(spark, folder).jobs, ["row_no", "local_code", "agency_code", "unit_code"]
    )


def deidentified_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the personally identifying columns from the job rows."""
    pii_columns = [
        "member_id",
        "employee_no",
        "affiliate_id",
        "birth_date",
        *EMAIL_COLUMNS,
    ]
    return columns.drop_columns(Tables(spark, folder).jobs, pii_columns)


def sites_with_work_address(spark: SparkSession, folder: str) -> DataFrame:
    """Return the site rows with ``street`` copied to ``work_address``."""
    return columns.set_columns(Tables(spark, folder).sites, work_address="street")


def flagged_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Set ``in_program`` to ``Y`` on every enrolment row, regardless of ``program_active``."""
    return columns.set_columns(Tables(spark, folder).enrolments, in_program="'Y'")


def typed_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contact row's ids and normalized phone, cast to the mailing list column types."""
    phones = Tables(spark, folder).contacts.selectExpr(
        "row_no", "member_id", "cell_phone"
    )
    return columns.enforce_types(normalize_phones(phones, ["cell_phone"]), WORK.types)


def site_column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the type and completeness of each column in the site export."""
    return profile_fill(Tables(spark, folder).sites)


def upload_column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the populated work list values for each of the mailing service's headers."""
    tables = Tables(spark, folder)
    work_df = finalize(
        ListParts.prepare(tables, tables.codes, [WORK]).base_rows(WORK), WORK
    )
    headers = {
        name: header
        for name, header in tables.header_map.headers(WORK.name).items()
        if name != "other_email"
    }
    renamed_df = columns.rename_columns(
        columns.keep_columns(work_df, WORK.base_columns), headers
    )
    return profile_fill(renamed_df).selectExpr(
        "column_name AS header", "n_rows", "n_filled"
    )


def published_home_addresses(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the home addresses as CSV and read them back, preserving commas, quotes and line breaks."""
    addresses = latest_addresses(Tables(spark, folder).addresses)
    return publish_table(addresses, open_releases(spark, output, "home-addresses"))
