"""Reports on delivered CSV files: headers, validation results and schema drift."""

from pyspark.sql import DataFrame

from rosterpost.functions import csv_text
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich
from rosterpost.operators.ordering import with_previous
from rosterpost.operators.rules import drop_computed_nulls
from rosterpost.sources.deliveries import with_headers, with_status
from rosterpost.workspace import materialize

# Files that match on these keys are duplicates. Using the digest avoids shuffling file content.
DEDUP_KEYS = ("export_name", "digest")
DIGEST = "sha2(content, 256) AS digest"

# Range buckets over the delivery order, coarse to fine. The fine bucket splits up bulk deliveries.
_DELIVERY_BUCKETS = (
    "struct(date(delivered_at), hour(delivered_at))",
    "struct(delivered_at, shiftright(file_id, 16))",
)


def explode_header_columns(files: DataFrame) -> DataFrame:
    """Return one row per file and column, with the raw and normalized header."""
    columns = with_headers(files).selectExpr(
        "file_id",
        "export_name",
        "posexplode(arrays_zip(raw_headers, headers)) AS (place, names)",
    )
    return columns.selectExpr(
        "file_id",
        "place + 1L AS position",
        "export_name",
        "names.raw_headers AS raw_header",
        "names.headers AS header",
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's status, its record counts and the id of the earlier file it duplicates, if any."""
    widths_expr = f"IF(status IN ('ok', 'missing_columns'), {csv_text.record_widths('content')}, array())"
    parsed = with_status(files).selectExpr("*", DIGEST, f"{widths_expr} AS widths")
    file_stats = parsed.selectExpr(
        "file_id",
        *DEDUP_KEYS,
        "status",
        "missing_headers",
        "greatest(size(widths) - 1L, 0L) AS n_records",
        "bigint(size(filter(widths, width -> width < size(headers)))) AS n_short",
        "bigint(size(filter(widths, width -> width > size(headers)))) AS n_long",
    )
    file_stats = materialize(file_stats)
    duplicates = aggregate(
        file_stats, DEDUP_KEYS, first_id="min(file_id)", n_copies="count(*)"
    ).filter("n_copies > 1")
    return enrich(file_stats, duplicates, DEDUP_KEYS).selectExpr(
        "* EXCEPT (digest, first_id, n_copies)",
        "nullif(first_id, file_id) AS resent_of",
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return files whose columns differ from the previous delivery of the same export."""
    schemas = drop_computed_nulls(with_headers(files), "headers")
    lagged = with_previous(
        schemas,
        "export_name",
        ["delivered_at", "file_id"],
        ["file_id", "headers"],
        _DELIVERY_BUCKETS,
    )
    return lagged.filter("headers <> previous.headers").selectExpr(
        "file_id",
        "export_name",
        "previous.file_id AS previous_file_id",
        "array_sort(array_except(headers, previous.headers)) AS added",
        "array_sort(array_except(previous.headers, headers)) AS removed",
        "array_intersect(headers, previous.headers) <> array_intersect(previous.headers, headers) AS reordered",
    )
