"""Normalize and validate missing values, flags, names, phone numbers, emails and postal addresses."""

from collections.abc import Sequence

from rosterpost.functions.sql import is_in, literal

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Placeholders that spreadsheets and data tools write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A phone extension: "ext", "ext." or "x", optional whitespace, then digits.
PHONE_EXTENSION = r"(ext\.?|x)\s*\d+"

MAX_EMAIL_LENGTH = 254


def strip(text: str) -> str:
    """Strip leading and trailing whitespace; ``trim`` alone would leave tabs and line breaks."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def normalize_text(text: str) -> str:
    """Strip and lowercase a string so that comparisons ignore case and surrounding whitespace."""
    return f"lower({strip(text)})"


def matches(text: str, pattern: str) -> str:
    """Check whether the regex matches the entire string."""
    anchored = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def null_if_missing(text: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Replace missing-value tokens with null, leaving other values unchanged.

    Uses ``repeat`` rather than a plain ``CASE`` so that Spark can infer that a non-null result
    requires a non-null input, and push that filter down to the scan.
    """
    max_token_bytes = max((len(token.encode()) for token in tokens), default=0)
    return f"repeat({text}, CASE WHEN octet_length({text}) > {max_token_bytes} OR NOT {is_in(text, tokens)} THEN 1 END)"


def flag(text: str) -> str:
    """Parse "true" or "false" as a boolean, ignoring case and padding. Anything else gives null."""
    return (
        f"CASE {normalize_text(text)} WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def is_true(text: str) -> str:
    """Check whether the flag parses as true. Never null, so it is safe to negate."""
    return f"({normalize_text(text)} <=> 'true')"


def is_false(text: str) -> str:
    """Check whether the flag parses as false. Never null, so it is safe to negate."""
    return f"({normalize_text(text)} <=> 'false')"


def proper_name(text: str) -> str:
    """Capitalize the first character and lowercase the rest. Null becomes an empty string."""
    lowered = f"lower({text})"
    initial = f"left({lowered}, 1)"
    # Uppercasing is much cheaper than title-casing, and they differ only for non-ASCII characters.
    capital = f"CASE WHEN ascii({text}) < 128 THEN upper({initial}) ELSE initcap({initial}) END"
    return f"coalesce(concat({capital}, substring({lowered}, 2)), '')"


def phone_digits(text: str) -> str:
    """Normalize a phone number to 11 digits, dropping extensions.

    Ten-digit numbers get a leading 1, 11-digit numbers are kept, and other lengths give null.
    """
    strip_pattern = rf"(?i)(?=\D)(?:{PHONE_EXTENSION}|\D)"
    digits = f"regexp_replace({text}, {literal(strip_pattern)}, '')"
    return f"concat(try_element_at(map(10, '1', 11, ''), length({digits})), {digits})"


def email_key(email: str) -> str:
    """Lowercase an email for matching and output, without trimming or validating it."""
    return f"lower({email})"


def has_one_at_sign(email: str) -> str:
    """Check whether the email contains exactly one ``@``."""
    return matches(email, "[^@]*+@[^@]*+")


def email_domain(email: str) -> str:
    """Extract the text after the last ``@``."""
    return f"substring_index({email}, '@', -1)"


def email_problem(email: str) -> str:
    """Return the first validation error that makes the email undeliverable, or null if there is none."""
    well_formed = matches(email, r"[^@\s]++@[^@\s.]++(?:\.[^@\s.]++)++")
    return rf"""CASE
        WHEN {well_formed} THEN IF(length({email}) > {MAX_EMAIL_LENGTH}, 'too_long', NULL)
        WHEN {email} <> {strip(email)} THEN 'padded'
        WHEN NOT {has_one_at_sign(email)} OR startswith({email}, '@') THEN 'at_sign'
        WHEN {email} RLIKE r'\s' THEN 'inner_space'
        WHEN {email} IS NOT NULL THEN 'domain'
    END"""


def street_key(street: str) -> str:
    """Normalize a street line by stripping it, lowercasing it and collapsing whitespace."""
    return rf"regexp_replace({normalize_text(street)}, r'\s+', ' ')"


def zip_key(zip_code: str) -> str:
    """Drop a ZIP code's suffix and restore its leading zeros, returning null if nothing is left."""
    base = strip(f"substring_index({zip_code}, '-', 1)")
    return f"CASE WHEN {base} <> '' THEN lpad({base}, greatest(length({base}), 5), '0') END"
