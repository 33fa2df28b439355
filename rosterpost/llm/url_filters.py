"""Allow or block URLs using any number of pattern rules.

A rule is a host with an optional path prefix, such as ``example.net/en/``. It matches that host and
all its subdomains. The ``*`` wildcard matches any characters, except ``/`` when used in a host.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. Joining URL tokens
to this index yields candidate rules, and only their regular expressions are evaluated.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from rosterpost.functions.sql import literal
from rosterpost.llm.frames import pack_columns, settle, unpack_columns
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# A rule token can be indexed only if no adjacent wildcard could extend it.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL's tokens as the join key for rules that have no indexable token.
_CATCH_ALL_TOKEN = "''"


def _lower_ascii(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _wildcard_to_regex(pattern: str, wildcard: str) -> str:
    escaped = f"regexp_replace({pattern}, {literal(r'[\p{Punct}&&[^*]]')}, {literal(r'\\$0')})"
    return f"replace({escaped}, '*', {literal(wildcard)})"


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each distinct ``rule`` and ``verdict`` to a ``regex`` and the ``tokens`` a matching URL must contain."""
    parsed_rules = rules.filter("rule <> '' AND verdict IS NOT NULL").selectExpr(
        "rule",
        "IF(verdict IN ('allow', 'block'), verdict, raise_error(concat('unknown verdict: ', verdict))) AS verdict",
        f"""{_lower_ascii("substring_index(rule, '/', 1)")} AS host""",
        "regexp_extract(rule, '(?s)/.*', 0) AS path",
    )
    regex = (
        f"concat({literal(r'(?s)\A(?:[^/]*\.)?')}, {_wildcard_to_regex('host', '[^/]*')}, "
        f"{literal(r'(?=/|\z)')}, {_wildcard_to_regex('path', '.*')})"
    )
    full_pattern = "concat(host, IF(path = '', '/', path), '*')"
    tokens = f"regexp_extract_all({full_pattern}, {literal(_WHOLE_TOKEN_PATTERN)}, 0)"
    return parsed_rules.distinct().selectExpr(
        "rule", "verdict", f"{regex} AS regex", f"{tokens} AS tokens"
    )


def _explode_url_tokens(urls: DataFrame) -> DataFrame:
    tokens = f"array_union(regexp_extract_all(concat(host, path), {literal(_TOKEN_PATTERN)}, 0), array({_CATCH_ALL_TOKEN}))"
    return urls.selectExpr("host", "path", f"explode({tokens}) AS token")


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, ``regex`` and rarest ``token`` among the given hosts and paths."""
    rule_tokens = _compile_rules(rules).selectExpr(
        "rule", "verdict", "regex", "explode_outer(tokens) AS token"
    )
    rule_tokens = settle(rule_tokens)
    matched_tokens = enrich(
        _explode_url_tokens(urls).select("token"),
        rule_tokens.select("token"),
        ["token"],
        "left_semi",
    )
    token_counts = enrich(
        rule_tokens, aggregate(matched_tokens, ["token"], n_urls="count(*)"), ["token"]
    )
    rarest_token = f"coalesce(min_by(token, struct(coalesce(n_urls, 0), -length(token), token)), {_CATCH_ALL_TOKEN})"
    return settle(
        aggregate(token_counts, ["rule", "verdict", "regex"], token=rarest_token)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its highest-priority matching ``rule`` and the ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict`` (``allow`` or ``block``). The longest matching rule
    takes precedence; ties go to ``block``, then to the last rule in code point order. If no rule matches,
    the rule is null and the verdict is ``default``. Empty, null and duplicate rules have no effect.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the
    path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. URLs are matched
    without truncation. Returns one row per input row, including duplicates; empty input gives empty
    output. Existing columns with these four names are replaced.
    """
    host, path = (
        f"coalesce(regexp_extract(url, {literal(_URL_PATTERN)}, {group}), '')"
        for group in (1, 2)
    )
    packed = pack_columns(pages, host=_lower_ascii(host), path=path)
    urls = settle(packed.select("host", "path").distinct())
    candidates = _explode_url_tokens(urls).join(index_rules(rules, urls), "token")
    matches = candidates.filter("regexp_instr(concat(host, path), regex) > 0")
    best_matches = aggregate(
        matches, ["host", "path"], winner="max(struct(length(rule), verdict, rule))"
    )
    return unpack_columns(
        enrich(packed, best_matches, ["host", "path"]),
        host="host",
        path="path",
        rule="winner.rule",
        verdict=f"coalesce(winner.verdict, {literal(default)})",
    )
