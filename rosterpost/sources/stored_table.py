"""A Parquet table with exactly-once upserts of numbered batches."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterpost.operators.grouping import keep_latest
from rosterpost.sources.releases import Release, Releases, read_parquet_folders
from rosterpost.workspace import read_small_file, write_small_file

MAX_FOLDERS_READ = 32
_HISTORY_FILE = "_MERGED_BEFORE"


class StoredTable:
    """A merge-on-read table that returns the latest row per key, or all rows if it has no keys.

    Each batch writes only its changed rows, so write cost scales with the change, not the table size.
    When a read would need more than ``max_folders`` folders, the batch compacts the table into a full
    snapshot, and earlier folders are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        max_folders: int = MAX_FOLDERS_READ,
    ):
        self._spark = spark
        self._releases = Releases(spark, folder)
        self._schema = f"{schema}, _batch bigint"
        self._keys = list(keys)
        self._max_folders = max_folders

    def has_merged(self, batch_id: int) -> bool:
        """Return whether this batch was merged. A skipped batch returns False and can no longer be merged."""
        return any(
            first <= batch_id <= last for first, last in self._merged(self._live())
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert ``changes_df``, which must have one row per key. ``batch_id`` must exceed all merged IDs."""
        active_releases = self._live()
        if active_releases and active_releases[-1].number >= batch_id:
            raise ValueError(
                f"batch {batch_id} does not follow batch {active_releases[-1].number}"
            )
        batch_df = changes_df.selectExpr("*", f"{batch_id}L AS _batch")
        if len(active_releases) < self._max_folders:
            with self._releases.publish(batch_id, "changes") as folder:
                batch_df.write.parquet(folder)
        else:
            with self._releases.publish(batch_id, "snapshot") as folder:
                self._newest(
                    self._versions(active_releases).unionByName(batch_df)
                ).write.parquet(folder)
                write_small_file(
                    self._spark,
                    f"{folder}/{_HISTORY_FILE}",
                    json.dumps(self._merged(active_releases)),
                )
            # Keep the folders that were just superseded, since in-flight reads may still need them.
            self._releases.discard_own(before=active_releases[0].number)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``among`` to reduce a small merge's shuffle."""
        active_releases = self._live()
        versions_df = self._versions(active_releases)
        columns = versions_df.columns[:-1]
        if among is not None:
            versions_df = versions_df.join(
                among.selectExpr(*self._keys).distinct(), self._keys, "left_semi"
            )
        return (
            self._newest(versions_df) if len(active_releases) > 1 else versions_df
        ).selectExpr(*columns)

    def superseded(self) -> list[str]:
        """Return the folders that are no longer read and can be expired by retention cleanup."""
        active_releases = self._live()
        return [
            release.path
            for release in self._releases.committed()
            if release < active_releases[0]
        ]

    def _merged(self, releases: Sequence[Release]) -> list[list[int]]:
        """Return merged batch IDs as contiguous ``[first, last]`` ranges. A snapshot stores the ranges before it."""
        has_snapshot = releases and releases[0].kind == "snapshot"
        ranges = (
            json.loads(
                read_small_file(self._spark, f"{releases[0].path}/{_HISTORY_FILE}")
            )
            if has_snapshot
            else []
        )
        for release in releases:
            if ranges and ranges[-1][1] + 1 == release.number:
                ranges[-1][1] = release.number
            else:
                ranges.append([release.number, release.number])
        return ranges

    def _live(self) -> list[Release]:
        """Return the latest snapshot, if any, and all subsequent batches, oldest first."""
        active_releases = []
        for release in self._releases.newest_first():
            active_releases.insert(0, release)
            if release.kind == "snapshot":
                break
        return active_releases

    def _versions(self, releases: Sequence[Release]) -> DataFrame:
        return read_parquet_folders(
            self._spark, [release.path for release in releases], self._schema
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return (
            keep_latest(versions_df, self._keys, ["_batch"])
            if self._keys
            else versions_df
        )
