"""Validate and ingest delivered CSV export files."""

from pyspark.sql import DataFrame, SparkSession

from rosterpost.functions.sql import literal
from rosterpost.plans import intake
from rosterpost.plans.contracts import with_contract_code
from rosterpost.sources.deliveries import split_records
from rosterpost.sources.exports import Tables
from rosterpost.sources.landing import land_files
from rosterpost.sources.layouts import CONTACTS, CONTRACTS, Layout
from rosterpost.sources.releases import open_releases


def export_headers(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's columns with normalized names: whitespace trimmed and duplicates numbered."""
    return intake.explode_header_columns(Tables(spark, folder).files)


def export_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each file is accepted, which required columns are missing, and whether it was resent."""
    return intake.validate_files(Tables(spark, folder).files)


def export_layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift: deliveries in which an export's columns were added, removed or reordered."""
    return intake.detect_schema_drift(Tables(spark, folder).files)


def export_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that violate their export's schema, with their raw text, and report the reasons."""
    report_columns = (
        "file_id",
        "record_no",
        "export_name",
        "reason",
        "header",
        "bad_value",
    )
    invalid = (
        split_records(Tables(spark, folder).files)
        .filter("reason IS NOT NULL")
        .selectExpr(*report_columns, "record")
    )
    with open_releases(spark, output, "quarantine").publish() as release_path:
        invalid.write.parquet(release_path)
    return (
        spark.read.schema(invalid.schema)
        .parquet(release_path)
        .selectExpr(*report_columns)
    )


def _load_export(tables: Tables, layout: Layout, output: str | None) -> DataFrame:
    files = tables.files.filter(f"export_name = {literal(layout.name)}")
    with open_releases(tables.spark, output, layout.name).publish() as release_path:
        return land_files(files, release_path, [layout]).table(layout)


def load_contact_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load contact files with varying layouts into one typed table, preserving file order."""
    return _load_export(Tables(spark, folder), CONTACTS, output)


def contract_codes_from_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the contract files, which have a duplicate column header, and look up each record's contract code."""
    tables = Tables(spark, folder)
    codes = tables.codes
    return with_contract_code(
        _load_export(tables, CONTRACTS, output).drop("contract_ref"), codes
    )
