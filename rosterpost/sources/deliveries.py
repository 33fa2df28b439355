"""Validate and parse delivered CSV files with varying layouts, stored as one row per file.

Every transformation operates within a single row, so files are validated and parsed in parallel
without a shuffle. Malformed content never fails the job.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterpost.functions import csv_text
from rosterpost.functions.numbers import is_invalid_integer
from rosterpost.functions.sql import (
    Constant,
    pushdown_barrier,
    is_in,
    literal,
    literals,
)
from rosterpost.functions.text import null_if_missing, strip
from rosterpost.operators.columns import union_all
from rosterpost.sources.layouts import EXPORTS, Field, Layout
from rosterpost.workspace import resolve_listed_file


def _empty_files(files: DataFrame) -> DataFrame:
    """Return a row for each zero-byte file, which Spark lists but omits from the scan."""
    spark = files.sparkSession
    scanned_files = {
        name for (name,) in files.selectExpr("input_file_name()").collect()
    }
    rows = []
    for name in set(files.inputFiles()) - scanned_files:
        filesystem, path = resolve_listed_file(spark, name)
        rows.append(
            (path.toString(), filesystem.getFileStatus(path).getModificationTime())
        )
    empty_files = spark.createDataFrame(rows, "path string, millis bigint")
    return empty_files.selectExpr(
        "path", "timestamp_millis(millis) AS modificationTime", "binary('') AS content"
    )


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<folder>/<export name>/<file id>.csv`` as a row, even if empty. Ids increase in send order."""
    file_stem = r"regexp_extract(path, r'/(\d+)\.csv$', 1)"
    invalid_name_error = (
        "raise_error(concat('a delivered file must be named by its number: ', path))"
    )
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .load(folder)
    )
    return union_all([files, _empty_files(files)]).selectExpr(
        f"coalesce(try_cast({file_stem} AS bigint), {invalid_name_error}) AS file_id",
        "split_part(path, '/', -2) AS export_name",
        "CAST(modificationTime AS timestamp_ntz) AS delivered_at",
        "make_valid_utf8(string(content)) AS content",
    )


def _lookup_by_export(
    get_values: Callable[[Layout], Iterable[Constant]], exports: Sequence[Layout]
) -> str:
    """Return SQL that maps ``export_name`` to an array of literals, or null for an unknown export."""
    cases = (
        f"WHEN {literal(export.name)} THEN array({literals(get_values(export))})"
        for export in exports
    )
    return f"CASE export_name {' '.join(cases)} END"


def with_headers(files: DataFrame) -> DataFrame:
    """Add ``is_cut_off`` and the ``raw_headers`` and ``headers`` arrays, which are null if there is no header."""
    header = f"CASE WHEN NOT {csv_text.is_cut_off('content')} THEN {csv_text.header_record('content')} END"
    names = f"transform({csv_text.fields('_header')}, field -> {csv_text.unescape_field('field')})"
    return (
        files.selectExpr("*", f"{header} AS _header")
        .selectExpr(
            "*",
            "_header IS NULL AS is_cut_off",
            f"IF(_header <> '', {names}, NULL) AS raw_headers",
        )
        .selectExpr("*", f"transform(raw_headers, raw -> {strip('raw')}) AS _stripped")
        .selectExpr(
            "* EXCEPT (_header, _stripped)",
            f"{csv_text.suffix_duplicate_names('_stripped')} AS headers",
        )
    )


def with_status(files: DataFrame, exports: Sequence[Layout] = EXPORTS) -> DataFrame:
    """Add the header columns, ``missing_headers`` and ``status`` (``ok`` or the rejection reason)."""
    required_headers = _lookup_by_export(lambda export: sorted(export.headers), exports)
    status = f"""CASE
        WHEN NOT {is_in("export_name", (export.name for export in exports))} THEN 'unknown_export'
        WHEN is_cut_off THEN 'cut_off'
        WHEN headers IS NULL THEN 'empty'
        WHEN size(missing_headers) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END"""
    return (
        with_headers(files)
        .selectExpr(
            "*",
            f"coalesce(array_except({required_headers}, headers), array()) AS missing_headers",
        )
        .selectExpr("*", f"{pushdown_barrier(status)} AS status")
    )


def _records(
    files: DataFrame, exports: Sequence[Layout], fields: Sequence[Field]
) -> DataFrame:
    """Explode the accepted files into records and split each record into ``cells``.

    ``places`` holds the cell index of each field, or null for fields of other exports.
    ``integers`` lists the integer columns from left to right.
    """
    field_headers = _lookup_by_export(
        lambda export: (f.header if f in export.fields else None for f in fields),
        exports,
    )
    int_headers = _lookup_by_export(
        lambda export: (f.header for f in export.fields if f.kind == "bigint"), exports
    )
    cell_index = "int(array_position(headers, name)) - 1"
    accepted_files = with_status(files, exports).filter("status = 'ok'")
    indexed_files = accepted_files.selectExpr(
        "*",
        "size(headers) AS width",
        f"transform({field_headers}, name -> {cell_index}) AS places",
        f"sort_array(transform({int_headers}, name -> struct({cell_index} AS place, name AS header))) AS integers",
    )
    return (
        indexed_files.selectExpr(
            "*", f"posexplode({csv_text.records('content')}) AS (record_no, record)"
        )
        .filter("record_no > 0")
        .selectExpr("*", f"{pushdown_barrier(csv_text.fields('record'))} AS cells")
    )


def _parse_field(cell: str, field: Field) -> str:
    if field.kind == "bigint":
        return f"try_cast({null_if_missing(cell)} AS bigint) AS {field.name}"
    return f"{csv_text.unescape_field(null_if_missing(cell))} AS {field.name}"


def split_records(files: DataFrame, exports: Sequence[Layout] = EXPORTS) -> DataFrame:
    """Parse the accepted files of the given exports into one row per record, with a 1-based ``record_no``.

    Invalid records have a ``reason``, their raw text in ``record`` and, for an invalid integer, ``header`` and
    ``bad_value``. The typed columns of all exports follow; each record populates only those of its own export.
    """
    fields = list(dict.fromkeys(field for export in exports for field in export.fields))
    invalid_fields = (
        f"filter(integers, field -> {is_invalid_integer('get(cells, field.place)')})"
    )
    error_struct = f"struct(field.header, {csv_text.unescape_field('get(cells, field.place)')} AS text)"
    parsed_records = _records(files, exports, fields).selectExpr(
        "*",
        "size(cells) > width AS is_too_long",
        f"IF(size(cells) > width, NULL, get(transform({invalid_fields}, field -> {error_struct}), 0)) AS offender",
        *(
            _parse_field(f"get(cells, get(places, {index}))", field)
            for index, field in enumerate(fields)
        ),
    )
    return parsed_records.selectExpr(
        "file_id",
        "bigint(record_no) AS record_no",
        "export_name",
        "CASE WHEN is_too_long THEN 'too_many_fields' WHEN offender IS NOT NULL THEN 'bad_integer' END AS reason",
        "offender.header AS header",
        "offender.text AS bad_value",
        "IF(is_too_long OR offender IS NOT NULL, record, NULL) AS record",
        *(field.name for field in fields),
    )
