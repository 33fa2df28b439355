"""Row filters and conditional updates driven by flags and titles.

A flag is a string that parses as true, false or unknown; each operator documents how it handles unknown.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from rosterpost.functions.sql import pushdown_barrier, is_in, quote
from rosterpost.functions.text import is_false, is_true
from rosterpost.operators.columns import set_columns


def keep_unless_false(df: DataFrame, flag: str) -> DataFrame:
    """Drop the rows whose flag is false; rows with an unknown flag are kept."""
    return df.filter(f"NOT {is_false(quote(flag))}")


def keep_if_true(df: DataFrame, flag: str) -> DataFrame:
    """Keep the rows whose flag is true; rows with an unknown flag are dropped."""
    return df.filter(is_true(quote(flag)))


def keep_any(df: DataFrame, boolean_columns: Iterable[str]) -> DataFrame:
    """Keep the rows in which at least one of the boolean columns is true."""
    return df.filter(" OR ".join(map(quote, boolean_columns)))


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop the rows in which any key is null. Unlike ``dropna``, this filter is pushed down to Parquet scans."""
    return df.filter(" AND ".join(f"{quote(key)} IS NOT NULL" for key in keys))


def drop_computed_nulls(df: DataFrame, column: str) -> DataFrame:
    """Drop the rows in which an expensive computed column is null, evaluating it only once."""
    return drop_null_keys(
        set_columns(df, **{column: pushdown_barrier(quote(column))}), [column]
    )


def fail_where(df: DataFrame, errors: Mapping[str, str]) -> DataFrame:
    """Fail the job if a row matches any condition, using that condition's error message expression.

    A filter is evaluated for every row, whereas a check inside a column is skipped if the column is pruned.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN raise_error({message})"
        for condition, message in errors.items()
    )
    return df.filter(f"CASE {when_clauses} ELSE true END") if errors else df


def flag_values(
    df: DataFrame, column: str, values_by_flag: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Add one boolean column per flag, true where ``column`` exactly matches one of that flag's values."""
    predicates = {
        name: is_in(quote(column), values) for name, values in values_by_flag.items()
    }
    return set_columns(
        df,
        **{
            name: f"coalesce({predicate}, false)"
            for name, predicate in predicates.items()
        },
    )


def suppress(df: DataFrame, condition: str, columns: Iterable[str]) -> DataFrame:
    """Set the columns to null in rows that match the condition, without dropping any rows."""
    return set_columns(
        df, **{name: f"IF({condition}, NULL, {quote(name)})" for name in columns}
    )


def suppress_by_consent(
    df: DataFrame, columns_by_flag: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Set each consent flag's columns to null where the flag is false. Unknown consent leaves them unchanged."""
    for flag, columns in columns_by_flag.items():
        df = suppress(df, is_false(quote(flag)), columns)
    return df
