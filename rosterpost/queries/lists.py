"""Publish, sample and preview the final mailing lists."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterpost.functions.sql import literal
from rosterpost.operators.columns import union_all
from rosterpost.plans import publishing, review
from rosterpost.plans.audiences import AUDIENCES, PERSONAL, WORK, Audience
from rosterpost.plans.lists import PREVIEW_SIZE, SAMPLE_SEED, SAMPLE_SIZE, ListParts
from rosterpost.plans.runs import publish_run
from rosterpost.sources.exports import Tables
from rosterpost.sources.input_files import InputFiles, find_input_paths
from rosterpost.sources.landing import land_files
from rosterpost.sources.layouts import LIST_EXPORTS
from rosterpost.sources.releases import open_releases
from rosterpost.workspace import run_concurrently

EXAMPLE_JOB_ID = 78674


def publish_from_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    seed: int = SAMPLE_SEED,
    source_headers: Mapping[str, str] | None = None,
    multi_line: bool = False,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Turn a folder of CSV exports into the work list, the personal list and a sample for review.

    Each input of :class:`InputFiles` is ``<folder>/<name>.csv``, unless ``paths`` names another place.
    The three are released together or not at all. Returns one row per output, describing its
    files as read back.
    """
    inputs = InputFiles(
        spark,
        {**find_input_paths(spark, folder), **(paths or {})},
        source_headers,
        multi_line,
    )
    release_path = publish_run(
        inputs, open_releases(spark, output, "contact-lists"), seed=seed
    )
    return publishing.describe_outputs(spark, inputs.header_map, release_path)


def _build_validated_parts(tables: Tables, audiences: Sequence[Audience]) -> ListParts:
    """Validate that the inputs and lists have all required columns, then build the list parts."""
    reads = (
        partial(tables.require, LIST_EXPORTS),
        lambda: tables.header_map,
        lambda: tables.codes,
    )
    _, header_map, codes = run_concurrently(tables.spark, reads)
    publishing.validate_header_map(header_map, audiences)
    return ListParts.prepare(tables, codes, audiences)


def _publish_rows(
    tables: Tables, df: DataFrame, audience: Audience, output: str | None
) -> DataFrame:
    with open_releases(
        tables.spark, output, f"{audience.name}-list"
    ).publish() as release_path:
        publishing.write_list(df, audience, tables.header_map, release_path)
    return publishing.read_list(tables.spark, audience, tables.header_map, release_path)


def _publish_list(tables: Tables, audience: Audience, output: str | None) -> DataFrame:
    return _publish_rows(
        tables,
        _build_validated_parts(tables, [audience]).finished_list(audience),
        audience,
        output,
    )


def personal_list(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the mailable personal emails, with roles, job, home address, work site and work email."""
    return _publish_list(Tables(spark, folder), PERSONAL, output)


def work_list(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish the mailable work emails, with roles, latest job, home address, work site and personal email."""
    return _publish_list(Tables(spark, folder), WORK, output)


def review_sample(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    n: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Publish random rows of the personal list, to be checked by eye before it is uploaded."""
    tables = Tables(spark, folder)
    return _publish_rows(
        tables,
        _build_validated_parts(tables, [PERSONAL]).sample(PERSONAL, n, seed),
        PERSONAL,
        output,
    )


def lists_by_local(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish both lists partitioned by local, and return counts for each partition."""
    tables = Tables(spark, folder)
    parts = _build_validated_parts(tables, AUDIENCES)
    with open_releases(spark, output, "lists-by-local").publish() as release_path:
        publishing.write_both_lists(
            parts, tables.header_map, release_path, by_local=True
        )
    return publishing.count_by_local(
        publishing.read_both_lists(spark, tables.header_map, release_path)
    )


def lists_from_export_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish both lists directly from delivered CSV files, quarantining invalid files and records."""
    tables = Tables(spark, folder)
    publishing.validate_header_map(tables.header_map)
    codes = tables.codes
    with open_releases(spark, output, "lists-from-files").publish() as release_path:
        parts = ListParts.prepare(
            land_files(tables.files, release_path), codes, AUDIENCES
        )
        publishing.write_both_lists(parts, tables.header_map, release_path)
    return publishing.read_both_lists(spark, tables.header_map, release_path)


def work_list_preview(
    spark: SparkSession, folder: str, n: int = PREVIEW_SIZE
) -> DataFrame:
    """Return the first cleaned rows of the work list, in the order of the contacts export."""
    tables = Tables(spark, folder)
    return ListParts.unmeasured(tables, tables.codes, [WORK]).preview(WORK, n)


def list_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile column completeness in both lists, to detect joins or lookups that matched nothing."""
    tables = Tables(spark, folder)
    parts = ListParts.prepare(tables, tables.codes, AUDIENCES)
    return union_all(
        parts.profile(audience).selectExpr(
            f"{literal(audience.name)} AS list_name", "*"
        )
        for audience in AUDIENCES
    )


def review_sample_by_local(
    spark: SparkSession,
    folder: str,
    n: int = review.EMAILS_PER_LOCAL,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return a sample of personal emails stratified by local, so that small locals are also reviewed."""
    tables = Tables(spark, folder)
    return review.sample_by_local(tables.contacts, tables.jobs, n, seed)


def job_spot_check(
    spark: SparkSession, folder: str, job_id: int = EXAMPLE_JOB_ID
) -> DataFrame:
    """Return one job's work sites and personal contacts, for manually tracing a list entry."""
    tables = Tables(spark, folder)
    return review.get_rows_for_job(tables.contacts, tables.sites, job_id)
