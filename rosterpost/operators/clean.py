"""Data cleaning operators. Each step is a single projection and skips missing columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from rosterpost.functions import dates, numbers, text
from rosterpost.functions.sql import Constant, literal, quote
from rosterpost.operators.columns import set_columns

Rule = Callable[[str], str]


def apply_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply each rule to its column, skipping missing columns."""
    columns = [column for column in df.columns if column in rules]
    return (
        set_columns(df, **{column: rules[column](quote(column)) for column in columns})
        if columns
        else df
    )


def _apply_to_columns(df: DataFrame, columns: Iterable[str], rule: Rule) -> DataFrame:
    return apply_rules(df, dict.fromkeys(columns, rule))


def nullify_tokens(
    df: DataFrame, tokens: Sequence[str] = text.MISSING_TOKENS
) -> DataFrame:
    """Replace empty strings and missing-value tokens such as ``N/A`` with null in every string column."""
    columns = (column for column, dtype in df.dtypes if dtype == "string")
    return _apply_to_columns(
        df, columns, lambda value: text.null_if_missing(value, tokens)
    )


def normalize_emails(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lowercase email addresses without trimming or validating them."""
    return _apply_to_columns(df, columns, text.email_key)


def normalize_names(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Capitalize only the first character of names; null becomes an empty string."""
    return _apply_to_columns(df, columns, text.proper_name)


def normalize_phones(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Normalize free-form phone numbers to eleven digits; invalid numbers become null."""
    return _apply_to_columns(df, columns, text.phone_digits)


def parse_flags(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string flags as booleans; values other than true and false become null."""
    return _apply_to_columns(df, columns, text.flag)


def encode_flags(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Encode true as ``Y`` and everything else as null."""
    return _apply_to_columns(df, columns, lambda flag: f"CASE WHEN {flag} THEN 'Y' END")


def decode_flags(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Decode ``Y`` as true and everything else as false."""
    return _apply_to_columns(df, columns, lambda flag: f"{flag} <=> 'Y'")


def coerce_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse strings as integers; fractional, out-of-range and malformed values become null."""
    return _apply_to_columns(df, columns, numbers.whole_number)


def parse_dates(
    df: DataFrame,
    columns: Iterable[str],
    two_digit_year_start: int = dates.TWO_DIGIT_YEAR_START,
    extra_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse mixed-format dates as timestamps; unparseable values become null."""
    return _apply_to_columns(
        df,
        columns,
        lambda date: dates.parse_time(date, two_digit_year_start, extra_formats),
    )


def format_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Format timestamps as ``MM-dd-yyyy``; null becomes an empty string."""
    return _apply_to_columns(df, columns, dates.month_day_year)


def standardize_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Reformat mixed-format dates as ``MM-dd-yyyy``; unparseable values become empty strings."""
    return _apply_to_columns(df, columns, dates.standard_date)


def fill_defaults(
    df: DataFrame, columns: Iterable[str], default: Constant
) -> DataFrame:
    """Replace nulls with the default value."""
    return _apply_to_columns(
        df, columns, lambda value: f"coalesce({value}, {literal(default)})"
    )
