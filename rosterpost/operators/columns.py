"""Column validation, selection, renaming and casting. None of these triggers a job or a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterpost.functions.numbers import integer_or_fail
from rosterpost.functions.sql import quote
from rosterpost.functions.text import WHITE_SPACE


class MissingColumnsError(ValueError):
    """Raised when required columns are missing. ``missing`` lists all of them by table."""

    def __init__(self, missing: Mapping[str, Iterable[str]]):
        self.missing = {table: sorted(columns) for table, columns in missing.items()}
        super().__init__(
            "; ".join(f"{table} lacks {names}" for table, names in self.missing.items())
        )


def fail_on_missing(missing_by_table: Mapping[str, Iterable[str]]) -> None:
    """Raise a single error listing every table with missing columns, if there are any."""
    if missing := {
        table: columns for table, columns in missing_by_table.items() if columns
    }:
        raise MissingColumnsError(missing)


def require_columns(
    df: DataFrame, expected: Iterable[str], table: str = "the table"
) -> DataFrame:
    """Validate that ``df`` has the expected columns and return it. Extra columns are allowed."""
    if missing := set(expected).difference(df.columns):
        raise MissingColumnsError({table: missing})
    return df


def keep_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order. Names are treated literally, including dots."""
    return require_columns(df, columns).selectExpr(*map(quote, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike ``DataFrame.drop``, this raises if a column does not exist."""
    return require_columns(df, columns).drop(*columns)


def set_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection; every expression is evaluated against the input columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def rename_columns(
    df: DataFrame, renames: Mapping[str, str], table: str = "the table"
) -> DataFrame:
    """Rename columns simultaneously so that renames never chain. Other columns keep their name and position."""
    require_columns(df, renames, table)
    return df.toDF(*(renames.get(column, column) for column in df.columns))


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    return df.toDF(*(column.strip(WHITE_SPACE) for column in df.columns))


def enforce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, skipping missing columns. An invalid ``bigint`` value fails the job."""
    casts = {}
    for column, actual_type in df.dtypes:
        target_type = types.get(column, actual_type)
        if target_type == actual_type:
            continue
        if target_type == "bigint":
            casts[column] = integer_or_fail(f"string({quote(column)})", column)
        else:
            casts[column] = f"CAST({quote(column)} AS {target_type})"
    return set_columns(df, **casts)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
