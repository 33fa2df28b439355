"""Data quality reports for the exports."""

from pyspark.sql import DataFrame, SparkSession

from rosterpost.operators.profile import profile_values
from rosterpost.plans import estimates, quality
from rosterpost.plans.contracts import find_contract_mismatches
from rosterpost.sources.exports import Tables
from rosterpost.sources.layouts import EXPORTS


def export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the type, completeness and distinct values of every column in the seven exports."""
    tables = Tables(spark, folder)
    return profile_values({layout.name: tables.stored(layout) for layout in EXPORTS})


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report each export's join key coverage against the contacts export."""
    return quality.compute_key_coverage(Tables(spark, folder))


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the units, member types and contract names that the lookups would map to null."""
    tables = Tables(spark, folder)
    return quality.find_unmapped_values(tables.jobs, tables.contracts, tables.codes)


def contract_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find members whose bargaining unit implies a contract that differs from the contracts export."""
    tables = Tables(spark, folder)
    return find_contract_mismatches(tables.jobs, tables.contracts, tables.codes)


def date_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that are not valid past dates, with corrections for spreadsheet serial dates."""
    tables = Tables(spark, folder)
    return quality.find_invalid_dates(tables.jobs, tables.addresses)


def flag_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the spellings in each flag column to help detect unrecognized opt-out values."""
    return quality.count_flag_spellings(Tables(spark, folder))


def multi_site_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Find jobs that violate the assumption of one preferred address per job."""
    return quality.find_multi_site_jobs(Tables(spark, folder).sites)


def untracked_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find active titles that set no role flag, suggesting a tracked title for possible misspellings."""
    return quality.find_untracked_titles(Tables(spark, folder).positions)


def placeholder_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails and phone numbers frequent enough to indicate placeholder or shared values."""
    return estimates.find_frequent_values(Tables(spark, folder).contacts)


def address_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute age percentiles of mailable home addresses by state."""
    return estimates.compute_address_age_percentiles(Tables(spark, folder).addresses)
