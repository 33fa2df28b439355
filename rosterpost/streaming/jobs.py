"""File stream sources and the base class for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterpost.operators.clean import nullify_tokens
from rosterpost.operators.columns import union_all
from rosterpost.sources.exports import Exports
from rosterpost.sources.layouts import FILES_SCHEMA, Layout
from rosterpost.sources.parquet_files import fail_on_sentinels, with_sentinel_defaults
from rosterpost.sources.stored_table import StoredTable

FILES_PER_BATCH = 1_000
# PySpark initializes its foreachBatch callbacks on first use, and that initialization is not thread-safe.
_START_LOCK = threading.Lock()
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Feeds(Exports):
    """Reads each export as a stream of the Parquet files arriving in ``<folder>/<name>.parquet``.

    A stream fails on the first row of any file that is missing a declared column, whenever that file arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
    ):
        self._spark = spark
        self._folder = folder
        self._files_per_batch = files_per_batch

    def load(self, layout: Layout) -> DataFrame:
        return nullify_tokens(self._guarded(layout.name, layout.schema))

    @property
    def files(self) -> DataFrame:
        """A stream of delivered CSV files, one per row."""
        return self._guarded("export_files", FILES_SCHEMA)

    def arrivals(self, layout: Layout) -> DataFrame:
        """Stream each unvalidated ``row`` with its ``file``, plus one null ``row`` per file, including empty files."""
        df = self._read("parquet", layout.name, layout.schema)
        paths_df = self._read("binaryFile", layout.name, _LISTING_SCHEMA).selectExpr(
            "_metadata.file_path AS file"
        )
        return union_all(
            [
                nullify_tokens(df).selectExpr(
                    "_metadata.file_path AS file", "struct(*) AS row"
                ),
                paths_df,
            ]
        )

    def _guarded(self, name: str, schema: str) -> DataFrame:
        df = fail_on_sentinels(
            self._read("parquet", name, with_sentinel_defaults(schema)), schema, name
        )
        # Replace the column metadata so that the sentinel defaults do not propagate to downstream tables.
        return df.select(
            *(
                F.col(column).alias(column, metadata={"checked": True})
                for column in df.columns
            )
        )

    def _read(self, file_format: str, name: str, schema: str | StructType) -> DataFrame:
        reader = self._spark.readStream.format(file_format).schema(schema)
        return reader.option("maxFilesPerTrigger", self._files_per_batch).load(
            f"{self._folder}/{name}.parquet"
        )


class StreamJob(ABC):
    """Base class for streaming jobs that store their batches and checkpoint under one folder.

    On restart, Spark replays the interrupted batch. Commits are keyed by batch ID to make writes
    idempotent: a replayed batch is written only if the first attempt did not commit.
    """

    def __init__(self, stream_df: DataFrame, folder: str):
        self._stream = stream_df
        self._checkpoint = f"{folder}/checkpoint"
        self._next_batch: int | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    @abstractmethod
    def _is_stored(self, batch_id: int) -> bool: ...

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``) or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._stream.writeStream.outputMode("update").option(
            "checkpointLocation", self._checkpoint
        )
        with _START_LOCK:
            return writer.foreachBatch(self._store_once).trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.read()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        # A batch that directly follows one written by this instance cannot be a replay.
        is_next, self._next_batch = batch_id == self._next_batch, None
        if not is_next and self._is_stored(batch_id):
            # Write to the noop sink, because streaming state advances only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._store(batch_df, batch_id)
            self._next_batch = batch_id + 1


class LiveTable(StreamJob):
    """Upserts a stream's updated rows into a stored table by key."""

    def __init__(self, updates_df: DataFrame, folder: str, keys: Sequence[str]):
        super().__init__(updates_df, folder)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in updates_df.dtypes)
        self._table = StoredTable(
            updates_df.sparkSession, f"{folder}/table", schema, keys
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _is_stored(self, batch_id: int) -> bool:
        return self._table.has_merged(batch_id)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)
