"""Check incoming Parquet files for missing columns and append them to one table per export."""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from rosterpost.functions.sql import literal, literals
from rosterpost.operators.columns import MissingColumnsError, union_all
from rosterpost.sources.layouts import Layout
from rosterpost.sources.parquet_files import parse_column_types, stored_columns
from rosterpost.sources.releases import Releases, read_parquet_folders
from rosterpost.streaming.jobs import Feeds, StreamJob
from rosterpost.workspace import run_concurrently


class ExportFeed(StreamJob):
    """Appends an export's incoming rows and fails on any batch containing a file with missing columns.

    Nothing from the failed batch is written, and it fails again on restart until the file is fixed.
    Each file's footer is read individually; ``files_per_batch`` limits the number of reads per batch.
    """

    def __init__(self, feeds: Feeds, layout: Layout, folder: str):
        stream_df = feeds.arrivals(layout)
        super().__init__(stream_df, folder)
        self.layout = layout
        self._spark = stream_df.sparkSession
        self._batches = Releases(self._spark, f"{folder}/table")
        self._refusal: MissingColumnsError | None = None

    def read(self) -> DataFrame:
        folders = [batch.path for batch in self._batches.committed()]
        return read_parquet_folders(self._spark, folders, self.layout.schema)

    def catch_up(self) -> DataFrame:
        """Process all available files, or raise a single :class:`MissingColumnsError` listing all missing columns."""
        self._refusal = None
        try:
            return super().catch_up()
        except StreamingQueryException as exc:
            raise self._refusal or exc from None

    def _is_stored(self, batch_id: int) -> bool:
        return self._batches.has(batch_id)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        files = [file for (file,) in batch_df.select("file").distinct().collect()]
        file_columns = run_concurrently(
            self._spark, (partial(stored_columns, self._spark, file) for file in files)
        )
        if missing := {
            name
            for name in parse_column_types(self.layout.schema)
            for cols in file_columns
            if name not in cols
        }:
            self._refusal = MissingColumnsError({self.layout.name: missing})
            raise self._refusal
        with self._batches.publish(batch_id, "batch") as folder:
            batch_df.filter("row IS NOT NULL").select("row.*").write.parquet(folder)


def catch_up_feeds(spark: SparkSession, feeds: Sequence[ExportFeed]) -> DataFrame:
    """Run all feeds concurrently and report whether each stopped, its missing columns and its row count."""

    def run_and_summarize(feed: ExportFeed) -> DataFrame:
        try:
            loaded_df, missing = feed.catch_up(), []
        except MissingColumnsError as exc:
            loaded_df, missing = feed.read(), exc.missing[feed.layout.name]
        return loaded_df.selectExpr(
            f"{literal(feed.layout.name)} AS table_name",
            f"{bool(missing)} AS stopped",
            f"CAST(array({literals(missing)}) AS array<string>) AS missing_columns",
            "count(*) AS n_loaded",
        )

    return union_all(
        run_concurrently(spark, (partial(run_and_summarize, feed) for feed in feeds))
    )
