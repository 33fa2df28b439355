"""Change detection between runs, incremental merges and history reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterpost.plans import changes, history
from rosterpost.plans.publishing import publish_table
from rosterpost.plans.quality import AS_OF
from rosterpost.plans.stores import AddressStore, AudienceStore
from rosterpost.sources.exports import Tables
from rosterpost.sources.releases import open_releases
from rosterpost.workspace import new_folder_path


def contact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find contact records added, removed or changed since the previous run."""
    tables = Tables(spark, folder)
    return changes.find_changed_records(tables.prior_contacts, tables.contacts)


def consent_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find members who have withdrawn or restored consent since the previous run."""
    tables = Tables(spark, folder)
    return changes.find_consent_changes(tables.prior_contacts, tables.contacts)


def audience_delta(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the emails to add, update or remove on each list, avoiding a full re-upload."""
    tables = Tables(spark, folder)
    actions = changes.build_upload_actions(tables.prior_contacts, tables.contacts)
    return publish_table(
        actions,
        open_releases(spark, output, "audience-delta"),
        partition_by=["list_name"],
    )


def _resolve_batch_number(
    name: str, number: int | None, output: str | None, first: int
) -> int:
    """A table that outlasts the call needs the number; a default would make new data look like a replay."""
    if number is None and output is not None:
        raise ValueError(f"merging into {output} needs the number of the {name}")
    return first if number is None else number


def audience_upsert(
    spark: SparkSession, folder: str, output: str | None = None, run: int | None = None
) -> DataFrame:
    """Upsert the previous and current runs into the stored table of every email ever listed."""
    run = _resolve_batch_number("run", run, output, first=2)
    tables = Tables(spark, folder)
    store = AudienceStore(spark, output or new_folder_path(spark, "audience"))
    store.merge(tables.prior_contacts, run - 1)
    store.merge(tables.contacts, run)
    return store.read()


def merge_address_batch(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Upsert the folder's address rows, as the given batch, into the stored table of current addresses."""
    batch = _resolve_batch_number("batch", batch, output, first=0)
    store = AddressStore(spark, output or new_folder_path(spark, "addresses"))
    store.merge(Tables(spark, folder).addresses, batch)
    return store.read()


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return address versions with validity periods (SCD Type 2) for point-in-time lookups."""
    return history.build_address_periods(Tables(spark, folder).addresses)


def member_type_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between membership types per year."""
    tables = Tables(spark, folder)
    return history.count_type_transitions(tables.jobs, tables.codes)


def membership_by_month(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute month-end headcounts by local and membership type."""
    tables = Tables(spark, folder)
    return history.compute_monthly_headcounts(tables.jobs, tables.codes, as_of)
