"""Steps that clean values."""

from pyspark.sql import DataFrame, SparkSession

from rosterpost.operators import clean
from rosterpost.plans.audiences import EMAIL_COLUMNS, NAME_COLUMNS, ROLE_FLAGS
from rosterpost.plans.members import build_role_flags
from rosterpost.sources.exports import Tables
from rosterpost.sources.layouts import SITES


def sites_with_normalized_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the site rows with empty strings and tokens such as ``N/A`` converted to null."""
    return clean.nullify_tokens(Tables(spark, folder).stored(SITES))


def lower_cased_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each contact row's three emails for matching."""
    return clean.normalize_emails(
        Tables(spark, folder).contacts.selectExpr("row_no", *EMAIL_COLUMNS),
        EMAIL_COLUMNS,
    )


def consent_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each contact row's consent flags as true, false or unknown."""
    flags = ("email_allowed", "phone_allowed")
    return clean.parse_flags(
        Tables(spark, folder).contacts.selectExpr("row_no", *flags), flags
    )


def name_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and normalized names for each contact row."""
    raw_name_exprs = (f"{name} AS entered_{name}" for name in NAME_COLUMNS)
    names = Tables(spark, folder).contacts.selectExpr(
        "row_no", *raw_name_exprs, *NAME_COLUMNS
    )
    return clean.normalize_names(names, NAME_COLUMNS)


def phone_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and normalized cell phone for each contact row."""
    phones = Tables(spark, folder).contacts.selectExpr(
        "row_no", "cell_phone AS entered_phone", "cell_phone"
    )
    return clean.normalize_phones(phones, ["cell_phone"])


def site_employee_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each site row's employee number to an integer, or null if it is not a whole number."""
    return clean.coerce_integers(
        Tables(spark, folder).sites.selectExpr("job_id", "employee_no"), ["employee_no"]
    )


def address_update_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each address row's ``updated_on`` as a timestamp."""
    return clean.parse_dates(
        Tables(spark, folder).addresses.selectExpr("row_no", "updated_on"),
        ["updated_on"],
    )


def address_update_days(spark: SparkSession, folder: str) -> DataFrame:
    """Format each address row's ``updated_on`` as month-day-year."""
    return clean.format_dates(address_update_times(spark, folder), ["updated_on"])


def role_flags_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each role holder's flags, defaulting unset flags to ``N``."""
    return clean.fill_defaults(
        build_role_flags(Tables(spark, folder).positions), ROLE_FLAGS, "N"
    )


def active_enrolment_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each enrolment row with ``program_active`` encoded as ``Y`` when true."""
    flags = ["program_active"]
    return clean.encode_flags(
        clean.parse_flags(Tables(spark, folder).enrolments, flags), flags
    )
