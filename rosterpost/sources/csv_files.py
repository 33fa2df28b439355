"""Read exports and lookup tables, and write mailing lists, as CSV files with headers."""

import csv
import io
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rosterpost.functions import csv_text
from rosterpost.functions.numbers import is_invalid_integer
from rosterpost.functions.sql import is_in, literal, quote
from rosterpost.functions.text import WHITE_SPACE, matches, null_if_missing, strip
from rosterpost.operators.columns import MissingColumnsError, union_all
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.rules import fail_where
from rosterpost.sources.layouts import Layout

# Quotes are escaped by doubling. Splitting records on LF also handles CRLF files and, unlike Spark's
# line ending detection, preserves line breaks inside quoted fields.
_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}
# A valid field is either fully quoted or does not start with a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_HAS_QUOTE = """contains(_record, '"')"""
_MAX_PREVIEW_CHARS = 30
_BLANK_LINES = [
    bom + ending for bom in ("", csv_text.BYTE_ORDER_MARK) for ending in ("", "\r")
]


class TruncatedFileError(ValueError):
    """Raised when a file has an odd number of quotes and may be truncated mid-field."""


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write CSV files with headers to a new folder. Nulls and empty strings both become empty fields."""
    df.write.options(
        **_DIALECT,
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).partitionBy(*partition_by).csv(path, compression=compression)


def read_written_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read :func:`write_csv` output with the given ``types``. ``headers`` optionally maps columns to CSV headers."""
    csv_headers = [(headers or {}).get(column, column) for column in types]
    # Columns are read by position. Using the CSV headers only avoids a warning per file, and they must be unique.
    names = (
        csv_headers
        if len({header.lower() for header in csv_headers}) == len(csv_headers)
        else types
    )
    schema = ", ".join(
        f"{quote(name)} {data_type}" for name, data_type in zip(names, types.values())
    )
    df = (
        spark.read.schema(schema)
        .options(**_DIALECT, header=True, multiLine=True)
        .csv(path)
    )
    return df.selectExpr(
        *(f"{quote(name)} AS {quote(column)}" for name, column in zip(names, types))
    )


def read_header(spark: SparkSession, path: str, file: str | None = None) -> list[str]:
    """Return a file's raw header. If ``path`` is a folder, read ``file`` if given, otherwise an arbitrary file."""
    lines = spark.read.text(path, lineSep="\n").filter("_metadata.file_block_start = 0")
    if file is not None:
        lines = lines.filter(f"_metadata.file_path = {literal(file)}")
    n_lines = 1
    while True:
        head_lines = lines.take(n_lines)
        head_text = "".join(f"{line.value}\n" for line in head_lines).removeprefix(
            csv_text.BYTE_ORDER_MARK
        )
        # Append a sentinel line, which parses as a separate record only if the header is complete.
        records = list(
            filter(None, csv.reader(io.StringIO(head_text + "end", newline="")))
        )
        if len(records) > 1 or len(head_lines) < n_lines:
            return records[0] if len(records) > 1 else []
        n_lines *= 8


def clean_headers(raw_headers: Iterable[str]) -> list[str]:
    """Strip whitespace and suffix duplicates: ``Contract, Contract`` becomes ``Contract, Contract.1``."""
    seen: Counter[str] = Counter()
    headers = []
    for name in (raw.strip(WHITE_SPACE) for raw in raw_headers):
        headers.append(f"{name}.{seen[name]}" if seen[name] else name)
        seen[name] += 1
    return headers


def _scan_files(spark: SparkSession, path: str) -> list[Row]:
    """Return ``file``, ``first_line``, ``n_lines`` and ``is_cut_off`` for each file, sorted by path.

    The scan can split any uncompressed file across tasks.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value",
    )
    file_stats = aggregate(
        lines,
        ["file"],
        first_line=f"min_by(value, (block, place)) FILTER (WHERE NOT {is_in('value', _BLANK_LINES)})",
        n_lines="count(*)",
        is_cut_off=f"count_if({csv_text.is_cut_off('value')}) % 2 = 1",
    )
    return sorted(file_stats.collect())


def _strip_line_ending(index: int) -> str:
    """Return SQL that strips the CR a CRLF ending leaves on a field that is last in its record and unquoted."""
    field = f"_{index}"
    ends_quoted = matches("_record", f'(?s)(?:{_FIELD_PATTERN},)*+".*')
    has_trailing_cr = rf"_last = {index} AND endswith({field}, '\r') AND NOT ({_HAS_QUOTE} AND {ends_quoted})"
    return f"IF({has_trailing_cr}, left({field}, length({field}) - 1), {field})"


class CsvTable:
    """Reader for a CSV file or folder that resolves columns from each file's own header.

    Parsing is the same for all file sizes: a record is either read intact or fails the job. A file
    with an odd number of quotes is rejected up front as truncated. Line breaks inside fields require
    ``multi_line``, which makes Spark read each file in one task. Gzip files (``*.gz``) are also not splittable.
    """

    def __init__(self, spark: SparkSession, path: str, multi_line: bool = False):
        self._spark = spark
        self._path = path
        self._multi_line = multi_line
        self._files = _scan_files(spark, path)
        if truncated_files := [file.file for file in self._files if file.is_cut_off]:
            raise TruncatedFileError(f"a quote is never closed in {truncated_files}")

    @cached_property
    def _layouts(self) -> dict[tuple[str, ...], list[str]]:
        """File paths grouped by header. Files whose first line is the same complete record share one header read."""
        header_cache = {}
        files_by_header = defaultdict(list)
        for file, first_line, *_ in self._files:
            cache_key = file if (first_line or "").count('"') % 2 else first_line
            if cache_key not in header_cache:
                header_cache[cache_key] = tuple(
                    read_header(self._spark, self._path, file)
                )
            files_by_header[header_cache[cache_key]].append(file)
        return files_by_header or {(): []}

    @property
    def headers(self) -> list[str]:
        """The cleaned headers of the first file."""
        return clean_headers(next(iter(self._layouts)))

    @property
    def n_lines(self) -> int:
        """The total line count across all files, an upper bound on the record count."""
        return sum(file.n_lines for file in self._files)

    def lacks(self, headers: Iterable[str]) -> set[str]:
        """Return the given headers that are missing from at least one file."""
        return set(headers) - set.intersection(
            *(set(clean_headers(raw)) for raw in self._layouts)
        )

    def read_text(self, headers: Mapping[str, str]) -> DataFrame:
        """Read string columns using a column-to-header mapping. Empty fields become empty strings."""
        return self._read(headers).selectExpr(
            *(f"coalesce({quote(name)}, '') AS {quote(name)}" for name in headers)
        )

    def read_export(self, layout: Layout) -> DataFrame:
        """Read a typed export, converting missing-value tokens to null. An invalid integer fails the job.

        ``row_no`` is a sort key that orders rows by file name, then by position within the file.
        """
        records = self._read({field.name: field.header for field in layout.fields})
        columns, checks = [], {}
        if layout.ordered:
            # Safe to broadcast: one row per file, no larger than the file listing Spark already holds.
            paths = [file.file for file in self._files]
            file_ranks = self._spark.createDataFrame(
                pa.table({"_file": paths, "_rank": range(len(paths))})
            )
            records = records.join(F.broadcast(file_ranks), "_file", "left")
            columns.append("struct(_rank, _block, _place) AS row_no")
        for name, header, data_type in layout.fields:
            columns.append(
                f"try_cast({null_if_missing(name)} AS {data_type}) AS {name}"
            )
            if data_type == "bigint":
                message = literal(f"{layout.name}: {header} is not an integer: ")
                checks[is_invalid_integer(name)] = f"concat({message}, {name})"
        return fail_where(records, checks).selectExpr(*columns)

    def _read(self, headers: Mapping[str, str]) -> DataFrame:
        if missing := self.lacks(headers.values()):
            raise MissingColumnsError({self._path: missing})
        return union_all(
            self._read_layout(raw_headers, headers) for raw_headers in self._layouts
        )

    def _read_layout(
        self, raw_headers: tuple[str, ...], headers: Mapping[str, str]
    ) -> DataFrame:
        """Read the source position and requested columns of each data record in the files with this header."""
        indices = {
            name: clean_headers(raw_headers).index(header)
            for name, header in headers.items()
        }
        is_header = " AND ".join(
            f"{strip(f'_{index}')} <=> {literal(raw_headers[index].strip(WHITE_SPACE))}"
            for index in indices.values()
        )
        exprs = (
            f"{_strip_line_ending(index)} AS {quote(name)}"
            for name, index in indices.items()
        )
        return (
            self._records(raw_headers)
            .filter(f"NOT ({is_header})")
            .selectExpr("_file", "_block", "_place", *exprs)
        )

    def _records(self, raw_headers: tuple[str, ...]) -> DataFrame:
        """Return validated records with fields ``_0``, ``_1``, etc., the raw text and the ``_last`` field index."""
        # An extra schema field makes Spark treat every valid record as malformed and expose its raw text.
        fields = [f"_{index}" for index in range(len(raw_headers) + 1)]
        reader = self._spark.read.schema(
            ", ".join(f"{name} string" for name in (*fields, "_record"))
        )
        reader = reader.options(
            **_DIALECT, multiLine=self._multi_line, columnNameOfCorruptRecord="_record"
        )
        records = reader.csv(self._path).filter("_record IS DISTINCT FROM ''")
        if len(self._layouts) > 1:
            records = records.filter(
                is_in("_metadata.file_path", self._layouts[raw_headers])
            )
        n_commas = "octet_length(_record) - octet_length(replace(_record, ','))"
        records = records.selectExpr(
            "*",
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _block",
            "monotonically_increasing_id() AS _place",
            f"IF({_HAS_QUOTE}, size({csv_text.fields('_record')}) - 1, {n_commas}) AS _last",
        )

        hint = (
            ""
            if self._multi_line
            else " (ask for multi-line reading if fields hold line breaks)"
        )
        has_valid_quoting = matches(
            "_record", f"(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}"
        )
        checks = {
            f"{_HAS_QUOTE} AND NOT {has_valid_quoting}": f"a field whose quotes do not close at its end{hint}",
            f"_record IS NULL OR _last >= {len(raw_headers)}": "a record with more fields than its header",
        }
        # Referencing every field also prevents column pruning, which would hide the raw text.
        preview = f"left(concat_ws(',', {', '.join(fields)}), {_MAX_PREVIEW_CHARS})"
        messages = {
            cond: f"concat(_file, {literal(f' has {error}: ')}, {preview})"
            for cond, error in checks.items()
        }
        return fail_where(records, messages)
