"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich
from rosterpost.plans.intake import DEDUP_KEYS, DIGEST
from rosterpost.sources.deliveries import with_status
from rosterpost.sources.landing import LandedRecords, land_records
from rosterpost.sources.releases import Releases
from rosterpost.sources.stored_table import StoredTable
from rosterpost.streaming.jobs import StreamJob
from rosterpost.workspace import materialize

_MAX_BROADCAST_FILES = 200_000
_LEDGER_SCHEMA = "batch bigint, file_id bigint, export_name string, digest string, status string, missing_headers array<string>"


class FileIntake(StreamJob):
    """Validates incoming files, deduplicates them by content and appends their records to the typed tables.

    Each batch first records its files in a ledger with status ``ok``, ``copy`` (duplicate) or a rejection
    reason. It then atomically commits the valid and quarantined records from the ``ok`` files.
    If the job stops between these steps, the replayed batch resumes at the second step.
    """

    def __init__(self, files_df: DataFrame, folder: str):
        super().__init__(files_df, folder)
        self._spark = files_df.sparkSession
        self._ledger = StoredTable(
            self._spark, f"{folder}/ledger", _LEDGER_SCHEMA, keys=()
        )
        self._batches = Releases(self._spark, f"{folder}/batches")

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row per received file."""
        return self._ledger.read()

    def records(self) -> LandedRecords:
        """Return a reader for the typed tables and the quarantine table."""
        return LandedRecords(
            self._spark, [batch.path for batch in self._batches.committed()]
        )

    def read(self) -> DataFrame:
        """Return file and record counts by outcome for each export. Record counts come from the landed tables."""
        return aggregate(
            union_all([self.ledger(), self.records().outcomes()]),
            ["export_name"],
            n_files="count(status)",
            n_copies="count_if(status = 'copy')",
            n_rejected="count_if(status NOT IN ('ok', 'copy'))",
            n_loaded="count_if(status IS NULL AND reason IS NULL)",
            n_quarantined="count(reason)",
        )

    def _is_stored(self, batch_id: int) -> bool:
        return self._batches.has(batch_id)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._ledger.has_merged(batch_id):
            self._ledger.upsert(self._ledger_entries(batch_df, batch_id), batch_id)
        skipped_df = self.ledger().filter(f"batch = {batch_id} AND status <> 'ok'")
        with self._batches.publish(batch_id, "batch") as folder:
            land_records(batch_df.join(skipped_df, "file_id", "left_anti"), folder)

    def _ledger_entries(self, files_df: DataFrame, batch_id: int) -> DataFrame:
        """Build the batch's ledger rows, marking duplicate files as ``copy``.

        A file is a duplicate if its content appeared in an earlier batch or under a lower ``file_id`` in this one.
        """
        status_df = materialize(
            with_status(files_df).selectExpr(
                "file_id", "export_name", DIGEST, "status", "missing_headers"
            )
        )
        keys_df = status_df.select(*DEDUP_KEYS)
        # Broadcasting the batch's digests lets Spark drop non-matching ledger rows during the scan.
        can_broadcast = status_df.count() <= _MAX_BROADCAST_FILES
        seen_df = self.ledger().join(
            F.broadcast(keys_df) if can_broadcast else keys_df,
            list(DEDUP_KEYS),
            "left_semi",
        )
        first_files_df = aggregate(status_df, DEDUP_KEYS, original="min(file_id)")
        originals_df = first_files_df.join(
            seen_df.filter("status <> 'copy'"), list(DEDUP_KEYS), "left_anti"
        )
        return enrich(status_df, originals_df, DEDUP_KEYS).selectExpr(
            f"{batch_id}L AS batch",
            "file_id",
            *DEDUP_KEYS,
            "IF(file_id = original, status, 'copy') AS status",
            "missing_headers",
        )
