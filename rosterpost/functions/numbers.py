"""Parse integers from strings without precision loss, regardless of the session's ANSI mode."""

from rosterpost.functions.sql import literal
from rosterpost.functions.text import matches, null_if_missing

_INTEGER_PATTERN = r"\s*[+-]?\d+\s*"
_DECIMAL_PATTERN = r"\s*([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\s*"
_MAX_TRAILING_ZEROS = 18


def integer(text: str) -> str:
    """Parse an optional sign and digits as a bigint. Anything else, including ``12.0`` or overflow, gives null."""
    return f"CASE WHEN {matches(text, _INTEGER_PATTERN)} THEN try_cast({text} AS bigint) END"


def is_invalid_integer(text: str) -> str:
    """Check whether the value is neither an integer nor missing."""
    return f"({integer(text)} IS NULL AND {null_if_missing(text)} IS NOT NULL)"


def integer_or_fail(text: str, label: str) -> str:
    """Parse like :func:`integer`, but fail the job on invalid non-null input, reporting the label and value."""
    error_expr = (
        f"raise_error(concat({literal(label + ' is not an integer: ')}, {text}))"
    )
    return (
        f"CASE WHEN {text} IS NOT NULL THEN coalesce({integer(text)}, {error_expr}) END"
    )


def whole_number(text: str) -> str:
    """Parse a number such as ``007``, ``12.0`` or ``1e3`` as a bigint, or null if it is not a whole number.

    The decimal point is shifted within the string, since a double or decimal would lose precision on long fractions.
    """
    sign, integer_part, fractional_part, exponent = (
        f"regexp_extract({text}, {literal(_DECIMAL_PATTERN)}, {group})"
        for group in (1, 2, 3, 4)
    )
    digits = f"trim(TRAILING '0' FROM concat({integer_part}, {fractional_part}))"
    power = f"CASE WHEN {exponent} = '' THEN 0L ELSE try_cast({exponent} AS int) END"
    n_zeros = f"({power} + length({integer_part}) - length({digits}))"
    return f"""CASE
        WHEN {matches(text, _INTEGER_PATTERN)} THEN try_cast({text} AS bigint)
        WHEN NOT {matches(text, _DECIMAL_PATTERN)} THEN NULL
        WHEN {digits} = '' THEN 0L
        WHEN {n_zeros} BETWEEN 0 AND {_MAX_TRAILING_ZEROS}
            THEN try_cast(concat({sign}, {digits}, repeat('0', int({n_zeros}))) AS bigint)
    END"""
