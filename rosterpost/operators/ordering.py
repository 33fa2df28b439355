"""Order-dependent operators that avoid moving an entire table or key into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterpost.functions.sql import literals, quote, struct
from rosterpost.operators.columns import set_columns
from rosterpost.operators.grouping import aggregate
from rosterpost.workspace import materialize


def _over_clause(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
    )


def sort_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending by the columns, nulls last."""
    return df.orderBy(*(F.asc_nulls_last(column) for column in order))


def first_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in :func:`sort_rows` order, with a 1-based ``position``.

    Each task keeps only its local top ``n``, and the results are merged into one sorted partition.
    """
    order_by = ", ".join(f"{quote(column)} NULLS LAST" for column in order)
    return set_columns(
        sort_rows(df, order).limit(n),
        position=f"bigint(row_number() OVER (ORDER BY {order_by}))",
    )


def number_rows(df: DataFrame, order: Sequence[str], output_column: str) -> DataFrame:
    """Add a global 1-based row number in :func:`sort_rows` order, which must have no ties.

    Rows are range-partitioned and numbered within each partition. They are materialized to fix the
    partition boundaries, and per-partition row counts then determine each partition's offset.
    """
    # A sort reads its input twice, first to sample range boundaries; rereading shuffle output is cheap.
    sorted_df = sort_rows(df.hint("rebalance", *order), order)
    indexed_df = materialize(
        set_columns(
            sorted_df,
            _range="spark_partition_id()",
            _id="monotonically_increasing_id()",
        )
    )
    partition_stats = sorted(
        aggregate(
            indexed_df, ["_range"], first_id="min(_id)", n_rows="count(*)"
        ).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = next_number - first_id
        next_number += n_rows
    row_number_expr = (
        f"_id + array({literals(offsets)})[_range] AS {quote(output_column)}"
    )
    return indexed_df.selectExpr(*map(quote, df.columns), row_number_expr)


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    spans: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the given columns from the key's preceding row, or null for its first row.

    ``spans`` are expressions that split the ordering into ranges, from coarse to fine, such as the
    day of a timestamp. The lag is first computed within the finest range, and only each range's first
    and last rows take part in the next coarser window, so a hot key never lands in one window partition.
    """
    previous = "NULL"
    is_boundary = "true"
    salt_exprs = []
    for depth in range(len(spans), -1, -1):
        window = _over_clause([key, *spans[:depth], *salt_exprs], order)
        df = set_columns(
            df,
            previous=f"coalesce({previous}, lag({struct(columns)}) {window})",
            _is_edge=f"{is_boundary} AND (lag(true) {window} IS NULL OR lead(true) {window} IS NULL)",
        )
        previous, is_boundary = "previous", "_is_edge"
        salt_exprs = [f"CASE WHEN NOT _is_edge THEN hash({', '.join(order)}) END"]
    return df.drop("_is_edge")


def collapse_periods(
    df: DataFrame, key: str, timestamp: str, columns: Sequence[str], span: str
) -> DataFrame:
    """Merge each key's consecutive rows with equal values in ``columns`` into validity periods.

    Returns the key, ``valid_from``, ``valid_to`` (null for the last period), the columns and
    ``n_versions``. Timestamps must be unique per key. Periods are first computed within each time
    range defined by ``span``; only those at a range boundary are then merged across ranges.
    """
    versions = df.selectExpr(
        key,
        f"{span} AS span",
        f"{timestamp} AS valid_from",
        f"{struct(columns)} AS value",
    )

    span_window = _over_clause([key, "span"], ["valid_from"])
    period_starts = versions.selectExpr(
        "*",
        f"row_number() {span_window} AS place",
        f"count(*) OVER (PARTITION BY {key}, span) AS n_rows",
        f"NOT (value <=> lag(value) {span_window}) AS is_start",
    ).filter("is_start")
    partial_periods = period_starts.selectExpr(
        key,
        "valid_from",
        "value",
        f"lead(valid_from) {span_window} AS valid_to",
        f"coalesce(lead(place) {span_window}, n_rows + 1) - place AS n_versions",
        "place = 1 AS opens_span",
        f"CASE WHEN place > 1 AND lead(place) {span_window} IS NOT NULL THEN span END AS inside_span",
    )

    cross_span_window = _over_clause([key, "inside_span"], ["valid_from"])
    linked_periods = set_columns(
        partial_periods,
        valid_to=f"coalesce(valid_to, lead(valid_from) {cross_span_window})",
        continues=f"opens_span AND value <=> lag(value) {cross_span_window}",
    )
    periods = aggregate(
        linked_periods.selectExpr(
            "*", f"count_if(NOT continues) {cross_span_window} AS period"
        ),
        [key, "inside_span", "period", "value"],
        first_time="min(valid_from)",
        end_time="max_by(valid_to, valid_from)",
        n_versions="sum(n_versions)",
    )
    return periods.selectExpr(
        key, "first_time AS valid_from", "end_time AS valid_to", "value.*", "n_versions"
    )
