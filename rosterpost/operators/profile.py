"""Column-level data profiling with a single scan per table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rosterpost.functions.sql import is_in, literals, quote
from rosterpost.functions.text import MISSING_TOKENS
from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate

_FILL_STATES = ("null", "empty", "filled")


def _fill_state_code(column: str, dtype: str) -> str:
    is_empty = f"{column} = ''" if dtype == "string" else "false"
    return f"CASE WHEN {column} IS NULL THEN 'n' WHEN {is_empty} THEN 'e' ELSE 'f' END"


def profile_fill(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each column's data type and its counts of null, empty-string and filled values.

    ``weight`` optionally names a column of row weights. Rows are first counted by fill pattern,
    one letter per column, so that only the few distinct patterns are unpivoted.
    """
    columns = [(name, dtype) for name, dtype in df.dtypes if name != weight]
    state_codes = ", ".join(
        _fill_state_code(quote(name), dtype) for name, dtype in columns
    )
    weighted_df = df.selectExpr(
        f"concat({state_codes}) AS pattern", f"{weight or '1L'} AS n"
    )
    # A zero-weight row keeps every column in the result when the table is empty.
    patterns = union_all(
        [
            aggregate(weighted_df, ["pattern"], n="sum(n)"),
            df.sparkSession.sql("SELECT 0L AS n"),
        ]
    )
    stack_args = ", ".join(
        literals([position, *column])
        for position, column in enumerate(columns, start=1)
    )
    counts = aggregate(
        patterns.selectExpr(
            "*",
            f"stack({len(columns)}, {stack_args}) AS (place, column_name, data_type)",
        ),
        ["column_name", "data_type"],
        n_rows="sum(n)",
        **{
            f"n_{state}": f"sum(IF(substring(pattern, place, 1) = '{state[0]}', n, 0))"
            for state in _FILL_STATES
        },
    )
    return counts.selectExpr("*", "try_divide(n_filled, n_rows) AS fill_rate")


def profile_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact counts of nulls, missing-value tokens, and filled and distinct values per table and column.

    All columns share one shuffle keyed by column and value, with duplicates pre-aggregated map-side.
    """
    column_metadata, value_dfs = [], []
    for table, df in tables.items():
        values = ", ".join(f"string({quote(name)})" for name in df.columns)
        unpivoted_df = df.selectExpr(f"posexplode(array({values})) AS (place, value)")
        value_dfs.append(
            unpivoted_df.selectExpr(
                f"place + {len(column_metadata)} AS column_id", "value"
            )
        )
        for name, dtype in df.dtypes:
            column_metadata.append(
                f"({literals([len(column_metadata), table, name, dtype])})"
            )

    is_token = is_in("value", MISSING_TOKENS)
    metrics = {
        "n_rows": "sum(n)",
        "n_null": "sum(n) FILTER (WHERE value IS NULL)",
        "n_tokens": f"sum(n) FILTER (WHERE {is_token})",
        "n_filled": f"sum(n) FILTER (WHERE NOT {is_token})",
        "n_distinct": f"count_if(NOT {is_token})",
    }
    value_counts = aggregate(union_all(value_dfs), ["column_id", "value"], n="count(*)")
    metadata_df = value_counts.sparkSession.sql(
        f"VALUES {', '.join(column_metadata)} AS listed(column_id, table_name, column_name, data_type)"
    )
    return metadata_df.join(
        aggregate(value_counts, ["column_id"], **metrics), "column_id", "left"
    ).selectExpr(
        "table_name",
        "column_name",
        "data_type",
        *(f"coalesce({name}, 0L) AS {name}" for name in metrics),
    )
