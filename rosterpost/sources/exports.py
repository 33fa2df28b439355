"""A source-independent interface to the seven exports, and an implementation backed by Parquet tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from rosterpost.operators.clean import nullify_tokens
from rosterpost.operators.columns import fail_on_missing
from rosterpost.operators.lookup import CodeMaps
from rosterpost.sources import layouts
from rosterpost.sources.header_map import HeaderMap
from rosterpost.sources.layouts import Layout
from rosterpost.sources.parquet_files import ParquetTable
from rosterpost.workspace import run_concurrently


class Exports(ABC):
    """Base class that provides the plans with typed exports, with missing-value tokens converted to null."""

    @abstractmethod
    def load(self, layout: Layout) -> DataFrame:
        """Load the export described by ``layout``."""

    def rough_size(self, layout: Layout) -> int:
        """Estimate an export's row count for partitioning."""
        return self.load(layout).count()

    @cached_property
    def contacts(self) -> DataFrame:
        return self.load(layouts.CONTACTS)

    @cached_property
    def jobs(self) -> DataFrame:
        return self.load(layouts.JOBS)

    @cached_property
    def positions(self) -> DataFrame:
        return self.load(layouts.POSITIONS)

    @cached_property
    def enrolments(self) -> DataFrame:
        return self.load(layouts.ENROLMENTS)

    @cached_property
    def addresses(self) -> DataFrame:
        return self.load(layouts.ADDRESSES)

    @cached_property
    def sites(self) -> DataFrame:
        return self.load(layouts.SITES)

    @cached_property
    def contracts(self) -> DataFrame:
        return self.load(layouts.CONTRACTS)


class Tables(Exports):
    """Reader for a folder of tables, each stored as a Parquet file or folder named ``<name>.parquet``.

    Reading a table fails if any of its files is missing a declared column.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, ParquetTable] = {}

    def require(self, exports: Sequence[Layout]) -> None:
        """Check the exports for missing columns, reporting all of them in a single error."""
        checks = (
            partial(self._open(layout.name).absent_columns, layout.schema)
            for layout in exports
        )
        fail_on_missing(
            {
                layout.name: missing
                for layout, missing in zip(
                    exports, run_concurrently(self.spark, checks)
                )
            }
        )

    def stored(self, layout: Layout) -> DataFrame:
        """Read an export exactly as stored, preserving missing-value tokens."""
        return self._read(layout.name, layout.schema)

    def load(self, layout: Layout) -> DataFrame:
        return nullify_tokens(self.stored(layout))

    @cached_property
    def prior_contacts(self) -> DataFrame:
        """The contacts export from the previous run."""
        return self.load(layouts.PRIOR_CONTACTS)

    @cached_property
    def files(self) -> DataFrame:
        """Delivered CSV files, one row per file."""
        return self._read("export_files", layouts.FILES_SCHEMA)

    @cached_property
    def reviews(self) -> DataFrame:
        """Suspected duplicate members, with the manual review decision where available."""
        return self._read("match_reviews", layouts.REVIEWS_SCHEMA)

    @cached_property
    def codes(self) -> CodeMaps:
        return CodeMaps(self.read_text_table("code_maps", layouts.CODE_MAP_COLUMNS))

    @cached_property
    def header_map(self) -> HeaderMap:
        return HeaderMap.from_table(
            self.read_text_table("header_map", layouts.HEADER_MAP_COLUMNS)
        )

    def read_text_table(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Read a manually maintained table as strings, without converting missing-value tokens to null."""
        return self._read(name, ", ".join(f"{column} string" for column in columns))

    def _open(self, name: str) -> ParquetTable:
        return self._opened.setdefault(
            name, ParquetTable(self.spark, f"{self.folder}/{name}.parquet")
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._open(name).read(schema, name)
