"""Publish output atomically to numbered folders, each committed by a marker file.

A run writes all output to a new folder, creates the commit marker, and then writes the folder name to
the sibling ``CURRENT`` file. Readers follow that pointer, so a rerun replaces all outputs at once and an
interrupted run leaves the previous release active. Folders from earlier runs are never modified;
cleanup is left to the storage retention policy.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rosterpost.workspace import (
    exists,
    get_library_folder,
    resolve_hadoop_path,
    read_small_file,
    write_small_file,
)

COMMIT_MARKER = "_COMMITTED"
CURRENT_POINTER = "CURRENT"
# Release numbers are zero-padded to eight digits so that a listing sorted by name is in numeric order.
MAX_RELEASE_NUMBER = 99_999_999
# The release kind for a job's full output; the other kinds are parts of an incremental table.
WHOLE = "release"

_log = logging.getLogger(__name__)


class Release(NamedTuple):
    """A committed output folder."""

    number: int
    kind: str
    path: str


class Releases:
    """Manages the releases under a root folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._spark = spark
        self._published_here: list[Release] = []

    def committed(self) -> list[Release]:
        """Return the committed releases, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[Release]:
        """Iterate lazily over the committed releases from a single listing, newest first."""
        return self._find("[0-9]*")

    def has(self, number: int) -> bool:
        """Return whether the release with this number is committed."""
        return any(self._find(f"{number:08d}"))

    def served(self) -> Release | None:
        """Return the release that ``CURRENT`` points to, or ``None`` if there is no pointer yet."""
        pointer = f"{self.root}/{CURRENT_POINTER}"
        return (
            self._named(read_small_file(self._spark, pointer).strip())
            if exists(self._spark, pointer)
            else None
        )

    def current(self) -> str:
        """Return the path of the current release."""
        if (release := self.served()) is None:
            raise FileNotFoundError(f"{self.root} holds no complete release")
        return release.path

    def superseded(self) -> list[str]:
        """Return the paths of releases older than the current one, which retention cleanup should expire."""
        current = self.served()
        return [
            release.path
            for release in self.committed()
            if current and release < current
        ]

    @contextmanager
    def publish(self, number: int | None = None, kind: str = WHOLE) -> Iterator[str]:
        """Yield a new output folder, then commit it on success or delete it if the write fails."""
        if number is None:
            number = next((release.number for release in self.newest_first()), 0) + 1
        if not 0 <= number <= MAX_RELEASE_NUMBER:
            raise ValueError(
                f"releases are numbered from 0 to {MAX_RELEASE_NUMBER}, not {number}"
            )
        folder_name = f"{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/{folder_name}"
        try:
            yield folder
        except Exception:
            self._remove_own(folder)
            raise
        filesystem, marker_path = resolve_hadoop_path(
            self._spark, f"{folder}/{COMMIT_MARKER}"
        )
        filesystem.create(marker_path, False).close()
        if kind == WHOLE:
            write_small_file(
                self._spark, f"{self.root}/{CURRENT_POINTER}", f"{folder_name}\n"
            )
        self._published_here.append(Release(number, kind, folder))
        _log.info("published %s", folder)

    def discard_own(self, before: int) -> None:
        """Delete releases numbered below ``before``, but only those published by this instance."""
        while self._published_here and self._published_here[0].number < before:
            self._remove_own(self._published_here.pop(0).path)

    def _remove_own(self, folder: str) -> None:
        filesystem, hadoop_path = resolve_hadoop_path(self._spark, folder)
        filesystem.delete(hadoop_path, True)

    def _find(self, number_glob: str) -> Iterator[Release]:
        filesystem, pattern = resolve_hadoop_path(
            self._spark, f"{self.root}/{number_glob}-*-*/{COMMIT_MARKER}"
        )
        markers = filesystem.globStatus(pattern) or ()
        releases = (
            self._named(marker.getPath().toString().split("/")[-2])
            for marker in reversed(markers)
        )
        return (next(group) for _, group in groupby(releases, attrgetter("number")))

    def _named(self, folder_name: str) -> Release:
        number, kind, _ = folder_name.split("-")
        return Release(int(number), kind, f"{self.root}/{folder_name}")


def open_releases(spark: SparkSession, root: str | None, label: str) -> Releases:
    """Open the releases under ``root``, defaulting to the ``label`` subfolder of the shared library folder."""
    return Releases(spark, root or f"{get_library_folder(spark)}/{label}")


def read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], schema: str, **options: bool
) -> DataFrame:
    """Read the Parquet folders into one DataFrame, which is empty if no folders are given."""
    if not folders:
        return spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
        )
    return spark.read.schema(schema).options(**options).parquet(*folders)
