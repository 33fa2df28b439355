"""Parse records, fields and header names from CSV file contents stored in a string column.

``from_csv`` parses one record with a known schema; these functions parse a whole file with any schema.
The regex quantifiers are possessive, so matching is linear and long fields cannot overflow the stack.
"""

from rosterpost.functions.sql import literal

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches unquoted text, quoted text or a bare CR, up to a line break outside quotes.
_RECORD = literal(r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++')
# Captures the contents of a quoted field, or everything up to the comma for an unquoted field.
_FIELD_AND_COMMA = literal(r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)[^,]*+,')
_QUOTED = literal('"[^"]*+"')


def _strip_bom(content: str) -> str:
    has_bom = f"startswith({content}, {literal(BYTE_ORDER_MARK)})"
    return f"CASE WHEN {has_bom} THEN substring({content}, 2) ELSE {content} END"


def is_cut_off(content: str) -> str:
    """Check whether the file is truncated inside a quoted field, i.e. has an odd number of quotes."""
    return f"""((octet_length({content}) - octet_length(replace({content}, '"', ''))) % 2 = 1)"""


def header_record(content: str) -> str:
    """Extract the first record, or an empty string if there is none."""
    return f"regexp_extract({_strip_bom(content)}, {_RECORD}, 0)"


def records(content: str) -> str:
    """Extract all records, including the header. Preserves quoted line breaks and skips empty lines."""
    return f"regexp_extract_all({_strip_bom(content)}, {_RECORD}, 0)"


def fields(record: str) -> str:
    """Split a record into fields without their enclosing quotes. Pass each to :func:`unescape_field`."""
    quote_aware_split = (
        f"regexp_extract_all(concat({record}, ','), {_FIELD_AND_COMMA}, 1)"
    )
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def unescape_field(field: str) -> str:
    """Unescape doubled quotes in a field."""
    return f"""replace({field}, '""', '"')"""


def record_widths(content: str) -> str:
    """Count the fields in each record, starting with the header."""
    unquoted = (
        f"""IF(contains(record, '"'), regexp_replace(record, {_QUOTED}, ''), record)"""
    )
    unquoted_records = f"transform({records(content)}, record -> {unquoted})"
    return f"transform({unquoted_records}, bare -> 1 + octet_length(bare) - octet_length(replace(bare, ',')))"


def suffix_duplicate_names(names: str) -> str:
    """Suffix duplicate names in an array: ``.1`` for the second occurrence, ``.2`` for the third, and so on."""
    return f"""transform({names}, (name, earlier) -> CASE
        WHEN array_position({names}, name) > earlier THEN name
        ELSE concat(name, '.', string(earlier - size(array_remove(slice({names}, 1, earlier), name))))
    END)"""
