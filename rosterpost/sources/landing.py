"""Load delivered files in a single pass into one typed table per export and a quarantine table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterpost.functions.sql import is_in, literal
from rosterpost.sources.deliveries import split_records, with_status
from rosterpost.sources.exports import Exports
from rosterpost.sources.layouts import EXPORTS, Layout
from rosterpost.sources.releases import read_parquet_folders
from rosterpost.workspace import run_concurrently

QUARANTINE = "quarantine"

_RECORD_POSITION_SCHEMA = "file_id bigint, record_no bigint"
_QUARANTINE_SCHEMA = (
    "export_name string, reason string, header string, bad_value string, record string"
)


def land_records(
    files: DataFrame, folder: str, exports: Sequence[Layout] = EXPORTS
) -> None:
    """Write each record of the accepted files to ``<folder>/records/table=<export or quarantine>``."""
    partition_expr = (
        f"IF(reason IS NULL, export_name, {literal(QUARANTINE)}) AS `table`"
    )
    records_df = split_records(files, exports).selectExpr("*", partition_expr)
    records_df.write.partitionBy("table").parquet(f"{folder}/records")


class LandedRecords(Exports):
    """Reader for the records that :func:`land_records` wrote to the given folders."""

    def __init__(self, spark: SparkSession, folders: Sequence[str]):
        self._spark = spark
        self._folders = [f"{folder}/records" for folder in folders]

    def table(self, layout: Layout) -> DataFrame:
        """Return an export's valid records, including ``file_id`` and ``record_no``."""
        return self._read(
            [layout.name], f"{_RECORD_POSITION_SCHEMA}, {layout.field_schema}"
        )

    def load(self, layout: Layout) -> DataFrame:
        order_exprs = ["struct(file_id, record_no) AS row_no"] if layout.ordered else []
        return self.table(layout).selectExpr(*order_exprs, *layout.columns)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their position, rejection reason and raw text."""
        return self._read(
            [QUARANTINE], f"{_RECORD_POSITION_SCHEMA}, {_QUARANTINE_SCHEMA}"
        )

    def outcomes(self) -> DataFrame:
        """Return each record's ``export_name`` and quarantine ``reason`` (null for valid records)."""
        tables = [QUARANTINE, *(export.name for export in EXPORTS)]
        return self._read(tables, "export_name string, reason string")

    def _read(self, tables: Sequence[str], schema: str) -> DataFrame:
        # Spark lists all folders in parallel and prunes the other tables' files by path.
        records_df = read_parquet_folders(
            self._spark, self._folders, schema, recursiveFileLookup=True
        )
        path_filter = is_in(
            "split_part(_metadata.file_path, '/', -2)",
            (f"table={table}" for table in tables),
        )
        return records_df.filter(path_filter) if self._folders else records_df


def land_files(
    files: DataFrame, folder: str, exports: Sequence[Layout] = EXPORTS
) -> LandedRecords:
    """Load records from accepted files and report rejected files, with reasons, in ``<folder>/rejected``."""
    rejected_df = with_status(files, exports).filter("status <> 'ok'")
    report_df = rejected_df.selectExpr(
        "file_id", "export_name", "status", "missing_headers"
    )
    writes = (
        partial(land_records, files, folder, exports),
        partial(report_df.write.parquet, f"{folder}/rejected"),
    )
    run_concurrently(files.sparkSession, writes)
    return LandedRecords(files.sparkSession, [folder])
