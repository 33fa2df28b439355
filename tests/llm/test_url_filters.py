"""Tests for URL filtering, using brute-force rule matching as the reference. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from rosterpost.llm.url_filters import index_rules, apply_url_rules
from tests.llm.corpus import (
    MULTI_TASK_SETTINGS,
    table,
    with_conflicting_columns,
    drop_conflicting_columns,
)
from tests.support import bag, settings

RULES_SCHEMA = "rule string, verdict string"


def matches_rule(rule: str, host: str, path: str) -> bool:
    rule_host, slash, rule_path = (
        re.escape(part).replace(r"\*", ".*") for part in rule.partition("/")
    )
    return bool(
        re.fullmatch(rf"(.*\.)?{rule_host}", host) and re.match(slash + rule_path, path)
    )


def test_verdicts_match_brute_force_reference(spark):
    rng = random.Random(1)

    def generate_host_and_path(wildcards: list[str]) -> tuple[str, str]:
        host_labels = (
            "".join(
                rng.choices(["a", "b", "a-b", "é", *wildcards], k=rng.randint(1, 2))
            )
            for _ in range(rng.randint(1, 3))
        )
        path = "".join(
            rng.choices(
                ["/", "a", "B", ".", "\\", "$(", *wildcards], k=rng.randrange(4)
            )
        )
        return ".".join(host_labels), rng.choice(["", f"/{path}", f"/{path}"])

    rules = [
        ("".join(generate_host_and_path(["*"])), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    expected = []
    for host, path in (generate_host_and_path([]) for _ in range(1000)):
        _, verdict, rule = max(
            ((len(r), v, r) for r, v in rules if matches_rule(r, host, path)),
            default=(0, "block", None),
        )
        expected.append((f"http://{host}{path}?a/b", host, path, rule, verdict))
    pages = table(spark, (row[:1] for row in expected), "url string")
    with settings(spark, MULTI_TASK_SETTINGS):
        assert bag(
            apply_url_rules(pages, table(spark, rules, RULES_SCHEMA), default="block")
        ) == bag(expected)
    assert len({row[3] for row in expected}) > 30


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("NET/", "block"),
        ("a.net/en/", "allow"),
        ("a.net/en/", "allow"),
        (None, "block"),
        ("", "block"),
        ("x", None),
    ]
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("a.net/", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://planet/#://a.net/", "planet", "/", None, "allow"),
        ("HTTP://É.A.Net/en/\n", "É.a.net", "/en/\n", "a.net/en/", "allow"),
        ("://ba.net/en/", "ba.net", "/en/", "NET/", "block"),
        (
            "x://a.net/EN/" + "a/" * 50_000,
            "a.net",
            "/EN/" + "a/" * 50_000,
            "NET/",
            "block",
        ),
    ]
    pages = with_conflicting_columns(
        table(spark, (row[:1] for row in expected), "url string"), "Host", "rule"
    )
    assert bag(
        drop_conflicting_columns(
            apply_url_rules(pages, table(spark, rules, RULES_SCHEMA))
        )
    ) == bag(expected)


def test_indexes_rule_by_rarest_complete_token(spark):
    parsed_urls = table(
        spark,
        [("a.example.net", "/en/1"), ("b.example.net", "/en/2"), ("c.net", "/en/")],
        "host string, path string",
    )
    expected_tokens = {
        "example.net/en/": "example",
        "b.example.net": "b",
        "net/rare": "net",
        "rare*.net/": "net",
        "*bet*": "",
    }
    index = index_rules(
        table(spark, ((rule, "block") for rule in expected_tokens), RULES_SCHEMA),
        parsed_urls,
    )
    assert dict(index.select("rule", "token").collect()) == expected_tokens


def test_rejects_unknown_verdict(spark):
    with pytest.raises(PySparkException, match="unknown verdict: deny"):
        apply_url_rules(
            table(spark, [], "url string"),
            table(spark, [("net/", "deny")], RULES_SCHEMA),
        )
