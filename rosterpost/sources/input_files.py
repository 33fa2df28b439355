"""Read the list job's inputs from individual CSV or Parquet paths."""

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from rosterpost.functions.sql import literal
from rosterpost.operators.clean import nullify_tokens
from rosterpost.operators.columns import fail_on_missing, union_all
from rosterpost.operators.lookup import CodeMaps
from rosterpost.sources.csv_files import CsvTable
from rosterpost.sources.exports import Exports
from rosterpost.sources.header_map import HeaderMap
from rosterpost.sources.layouts import (
    CODE_MAP_COLUMNS,
    HEADER_MAP_COLUMNS,
    LIST_EXPORTS,
    Layout,
)
from rosterpost.sources.parquet_files import ParquetTable
from rosterpost.workspace import exists, resolve_listed_file, run_concurrently

_LOOKUPS = {
    "unit_codes": "unit",
    "member_type_codes": "member_type",
    "contract_codes": "contract",
}
_TEXT_TABLES = {"code_maps": CODE_MAP_COLUMNS, "header_map": HEADER_MAP_COLUMNS}
_EXPORTS = {layout.name: layout for layout in LIST_EXPORTS}
_PARQUET_MAGIC = b"PAR1"

INPUT_NAMES = (*_EXPORTS, *_TEXT_TABLES, *_LOOKUPS)


def find_input_paths(
    spark: SparkSession, folder: str, extension: str = "csv"
) -> dict[str, str]:
    """Return the paths of the inputs found at ``<folder>/<name>.<extension>``, keyed by name."""
    paths = {name: f"{folder}/{name}.{extension}" for name in INPUT_NAMES}
    return {name: path for name, path in paths.items() if exists(spark, path)}


def open_table(
    spark: SparkSession, path: str, multi_line: bool = False
) -> CsvTable | ParquetTable:
    """Open a CSV or Parquet file or folder, detecting the format from magic bytes rather than the extension."""
    files = spark.read.format("binaryFile").load(path)._jdf.inputFiles()
    if len(files):
        filesystem, hadoop_path = resolve_listed_file(spark, files[0])
        stream = filesystem.open(hadoop_path)
        try:
            if stream.readNBytes(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC:
                return ParquetTable(spark, path)
        finally:
            stream.close()
    return CsvTable(spark, path, multi_line)


def read_lookup(table: CsvTable | ParquetTable, map_name: str) -> DataFrame:
    """Read a lookup table's first two columns as key and code, regardless of their headers."""
    if len(table.headers) < 2:
        raise ValueError(
            f"the {map_name} lookup needs a column of keys and a column of codes"
        )
    lookup_df = table.read_text(dict(zip(("from_value", "to_value"), table.headers)))
    return lookup_df.selectExpr(f"{literal(map_name)} AS map_name", "*")


class InputFiles(Exports):
    """Reader for the six list exports, ``header_map`` and the lookup tables at the given ``paths``.

    The lookups are either ``code_maps``, or the two-column tables ``unit_codes``, ``member_type_codes``
    and, optionally, ``contract_codes``. ``source_headers`` overrides the default CSV headers, keyed by
    column name. If any file is missing columns, the constructor raises a single error listing them all.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        source_headers: Mapping[str, str] | None = None,
        multi_line: bool = False,
    ):
        required_lookups = (
            ["code_maps"]
            if "code_maps" in paths
            else ["unit_codes", "member_type_codes"]
        )
        if unknown_inputs := paths.keys() - INPUT_NAMES:
            raise ValueError(f"unknown inputs: {sorted(unknown_inputs)}")
        if (
            missing_inputs := {*_EXPORTS, "header_map", *required_lookups}
            - paths.keys()
        ):
            raise FileNotFoundError(f"no path for the inputs {sorted(missing_inputs)}")
        self._source_headers = source_headers or {}

        def open_and_validate(name: str) -> tuple[CsvTable | ParquetTable, set[str]]:
            table = open_table(spark, paths[name], multi_line)
            return table, self._absent_columns(name, table)

        tables, missing_columns = zip(
            *run_concurrently(
                spark, (partial(open_and_validate, name) for name in paths)
            )
        )
        self._tables = dict(zip(paths, tables))
        fail_on_missing(dict(zip(paths, missing_columns)))

    def load(self, layout: Layout) -> DataFrame:
        table = self._tables[layout.name]
        if isinstance(table, ParquetTable):
            return nullify_tokens(table.read(layout.schema, layout.name))
        return table.read_export(layout.with_headers(self._source_headers))

    def rough_size(self, layout: Layout) -> int:
        table = self._tables[layout.name]
        return (
            table.n_lines if isinstance(table, CsvTable) else super().rough_size(layout)
        )

    @cached_property
    def codes(self) -> CodeMaps:
        if "code_maps" in self._tables:
            return CodeMaps(self._read_text_table("code_maps"))
        lookup_names = (name for name in _LOOKUPS if name in self._tables)
        return CodeMaps(
            union_all(
                read_lookup(self._tables[name], _LOOKUPS[name]) for name in lookup_names
            )
        )

    @cached_property
    def header_map(self) -> HeaderMap:
        return HeaderMap.from_table(
            self._read_text_table("header_map"), self._source_headers
        )

    def _absent_columns(self, name: str, table: CsvTable | ParquetTable) -> set[str]:
        if name not in _EXPORTS:
            return table.lacks(_TEXT_TABLES[name]) if name in _TEXT_TABLES else set()
        if isinstance(table, ParquetTable):
            return table.absent_columns(_EXPORTS[name].schema)
        return table.lacks(_EXPORTS[name].with_headers(self._source_headers).headers)

    def _read_text_table(self, name: str) -> DataFrame:
        return self._tables[name].read_text(
            {column: column for column in _TEXT_TABLES[name]}
        )
