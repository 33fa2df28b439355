"""Parse dates whose format varies from row to row.

Each value is matched by regex, rewritten as an ISO string and cast once. Trying one datetime
pattern after another would raise and catch a JVM exception for every pattern that fails, and
would make the result depend on the session time zone.
"""

import re
from collections.abc import Sequence

from rosterpost.functions.sql import literal, literals
from rosterpost.functions.text import matches, strip

# Start of the 100-year window used to resolve two-digit years.
TWO_DIGIT_YEAR_START = 1960

_MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_MONTH_ABBREVIATIONS = tuple(name[:3] for name in _MONTH_NAMES)

# Maps each placeholder to (date part, regex). Supported years are 1678 to 2261.
_PLACEHOLDERS = {
    "yyyy": ("year", r"1[7-9]\d\d|2[01]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01]"),
    "yy": ("year", r"\d\d"),
    "M": ("month", "0?[1-9]|1[0-2]"),
    "MM": ("month", "0[1-9]|1[0-2]"),
    "MMM": ("month", f"(?i:{'|'.join(_MONTH_ABBREVIATIONS)})"),
    "MMMM": ("month", f"(?i:{'|'.join(_MONTH_NAMES)})"),
    "d": ("day", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "_H": ("hour", r" \d\d?"),
    "TH": ("hour", r"[ T]\d\d?"),
    "_h": ("hour", " 0?[1-9]| 1[0-2]"),
    "mmss": ("minutes", r":\d\d(?::\d\d)?"),
}

# Supported formats. Month-first is listed before day-first, so it takes precedence for ambiguous dates.
_MONTH_FIRST_FORMAT = "{M}/{d}/{yyyy}(?:{_H}{mmss})?"
_ISO_FORMAT = "{yyyy}-{M}-{d}(?:{TH}{mmss})?"
_NUMERIC_FORMATS = (
    _MONTH_FIRST_FORMAT,
    _ISO_FORMAT,
    "{yyyy}/{M}/{d}",
    "{M}-{d}-{yyyy}",
    "{d}/{M}/{yyyy}",
    "{yyyy}{MM}{dd}",
)
_TWELVE_HOUR_FORMATS = ("{M}/{d}/{yyyy}{_h}{mmss} [AaPp][Mm]",)
_TWO_DIGIT_YEAR_FORMATS = ("{M}/{d}/{yy}",)
_NAMED_MONTH_FORMATS = ("{MMMM} {d}, {yyyy}", "{MMM} {d}, {yyyy}", "{d}-{MMM}-{yyyy}")


def _format_to_regex(date_format: str) -> str:
    return date_format.format(
        **{name: f"({regex})" for name, (_, regex) in _PLACEHOLDERS.items()}
    )


def _fast_path_clauses(text: str) -> str:
    """Build ``WHEN`` clauses that skip the costly regex rewrite for unpadded values in the two common formats."""
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    year_and_time = f"substring_index({text}, '/', -1)"
    return f"""
        WHEN contains({text}, '/') AND {matches(text, _format_to_regex(_MONTH_FIRST_FORMAT))}
            THEN concat(left({year_and_time}, 4), '-', {month_and_day}, substring({year_and_time}, 5))
        WHEN contains({text}, '-') AND {matches(text, _format_to_regex(_ISO_FORMAT))} THEN {text}"""


def _to_iso_clause(text: str, formats: tuple[str, ...], **overrides: str) -> str:
    """Build a ``WHEN`` clause that rewrites values in the given formats as ISO strings.

    Each date part comes from its capture group unless ``overrides`` provides an expression for it.
    """
    alternatives = "|".join(formats)
    pattern = literal(rf"^\s*(?:{_format_to_regex(alternatives)})\s*\z")
    group_refs = dict.fromkeys(("year", "month", "day", "hour", "minutes"), "")
    for group_index, name in enumerate(re.findall(r"{(\w+)}", alternatives), start=1):
        group_refs[_PLACEHOLDERS[name][0]] += f"${group_index}"
    parts = {part: literal(refs) for part, refs in group_refs.items()} | overrides
    iso = "concat({year}, '-', {month}, '-', {day}, {hour}, {minutes})".format(**parts)
    return f"WHEN {text} RLIKE {pattern} THEN regexp_replace({text}, {pattern}, {iso})"


def parse_time(
    text: str,
    first_short_year: int = TWO_DIGIT_YEAR_START,
    other_formats: Sequence[str] = (),
) -> str:
    """Parse a string as ``timestamp_ntz``, returning null if no supported format gives a valid timestamp.

    ``other_formats`` are fallback Spark date patterns, such as ``d.M.yyyy``, tried in order.
    """
    clock_hour = rf"try_cast(regexp_extract({text}, r'(\d+):', 1) AS int)"
    hour = f"concat(' ', string({clock_hour} % 12 + IF({text} RLIKE '[Pp]', 12, 0)))"
    short_year = f"try_cast(right({strip(text)}, 2) AS int)"
    year = f"string({first_short_year} + pmod({short_year} - {first_short_year}, 100))"
    month_name = f"lower(regexp_extract({text}, '[A-Za-z]{{3}}', 0))"
    month = (
        f"string(array_position(array({literals(_MONTH_ABBREVIATIONS)}), {month_name}))"
    )
    parsed = f"""try_cast(CASE
        {_fast_path_clauses(text)}
        {_to_iso_clause(text, _NUMERIC_FORMATS)}
        {_to_iso_clause(text, _TWELVE_HOUR_FORMATS, hour=hour)}
        {_to_iso_clause(text, _TWO_DIGIT_YEAR_FORMATS, year=year)}
        {_to_iso_clause(text, _NAMED_MONTH_FORMATS, month=month)}
    END AS timestamp_ntz)"""
    fallbacks = (
        f"CAST(try_to_date({strip(text)}, {literal(fmt)}) AS timestamp_ntz)"
        for fmt in other_formats
    )
    return f"coalesce({', '.join([parsed, *fallbacks])})"


def month_day_year(time: str) -> str:
    """Format a date or timestamp as ``MM-dd-yyyy``. Null becomes an empty string."""
    iso = f"string(date({time}))"
    return f"coalesce(concat(substring({iso}, 6), '-', left({iso}, 4)), '')"


def standard_date(text: str) -> str:
    """Normalize a date string to ``MM-dd-yyyy``, or to an empty string if it cannot be parsed.

    Prefer this to parsing and formatting in two projections. Spark compiles the repeated parse into
    a separate method, whereas several inlined parses make a method too large for the JIT compiler.
    """
    return month_day_year(parse_time(text))
