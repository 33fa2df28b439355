"""Test scalar value rules against explicit cases and Python reference implementations. All values are synthetic."""

import csv
import io
import itertools
import random
import re
from datetime import datetime
from fractions import Fraction

import pytest

from rosterpost.functions import csv_text, dates, numbers, text
from rosterpost.functions.sql import literal, names_where, quote
from tests import support
from tests.support import make_df, settings


def evaluate_rule(spark, rule, values) -> dict:
    df = make_df(spark, [(value,) for value in values], "value string").repartition(2)
    return dict(df.selectExpr("value", rule("value")).collect())


def assert_rule_outputs(spark, rule, cases: dict) -> None:
    for ansi_enabled in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert evaluate_rule(spark, rule, cases) == cases


def random_texts(tokens: list[str], max_tokens: int, n_samples: int = 3000) -> set[str]:
    rng = random.Random(7)
    return {
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens)))
        for _ in range(n_samples)
    }


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "a\\b\\",
        "${spark.app.name}",
        "two\nlines",
        "%_\\%",
        None,
        True,
        -(2**63),
        1e-9,
    ]
    row = (
        spark.range(1)
        .toDF("a.`b`")
        .selectExpr(quote("a.`b`"), *map(literal, values))
        .first()
    )
    assert list(row) == [0, *values]


def test_names_where_sorts_and_skips_false_and_null(spark):
    names_expr = names_where(
        {"z": "true", "m": "false", "n": "boolean(NULL)", "a": "true"}
    )
    assert spark.sql(f"SELECT {names_expr}").first()[0] == ["a", "z"]


def test_null_if_missing_matches_only_exact_tokens(spark):
    unchanged_cases = {
        value: value for value in (" ", " NA", "na", "Null", "#N/A N/A!")
    }
    assert_rule_outputs(
        spark,
        text.null_if_missing,
        dict.fromkeys([*text.MISSING_TOKENS, None]) | unchanged_cases,
    )


def test_flag_parsing_accepts_only_true_and_false(spark):
    cases = {
        "TRUE": True,
        "\ttrue\r\n": True,
        " False ": False,
        "Y": None,
        "0": None,
        "\xa0TRUE": None,
        None: None,
    }
    assert_rule_outputs(spark, text.flag, cases)
    assert_rule_outputs(
        spark, text.is_true, {value: parsed is True for value, parsed in cases.items()}
    )
    assert_rule_outputs(
        spark,
        text.is_false,
        {value: parsed is False for value, parsed in cases.items()},
    )


def test_proper_name_capitalizes_only_first_character(spark):
    cases = {
        "MARY ANN": "Mary ann",
        "o'BRIEN": "O'brien",
        "éLAN": "Élan",
        " JO": " jo",
        "": "",
        None: "",
    }
    unicode_cases = {
        name: name.lower().capitalize()
        for name in random_texts(list("aZ -ßǆİΣжÉ𐐨1"), 3, 500)
    }
    assert_rule_outputs(spark, text.proper_name, cases | unicode_cases)


def test_phone_normalization(spark):
    def reference_phone_digits(value):
        digits = re.sub(
            "[^0-9]", "", re.sub(text.PHONE_EXTENSION, "", value, flags=re.I | re.A)
        )
        return {10: "1" + digits, 11: digits}.get(len(digits))

    cases = {
        "(200) 100-0100 Ext. 12": "12001000100",
        "2001000100X9": "12001000100",
        "+1 200 100 0100": "12001000100",
        "02001000100": "02001000100",
        "2001000100 extension 5": "20010001005",
        "fax 2001000100": None,
        "100-0100": None,
        None: None,
    }
    random_values = random_texts(
        ["20010", "00100", "7", " ", "x", "EXT", ".", "e", "\n", "٣"], 7
    )
    assert_rule_outputs(
        spark,
        text.phone_digits,
        cases | {value: reference_phone_digits(value) for value in random_values},
    )


def test_email_validation_reports_first_failed_check(spark):
    emails_by_problem = {
        None: ["é@exämple.org", "x" * 242 + "@example.org", None],
        "padded": [" a@@b", "a@example.org\n"],
        "at_sign": ["no email", "@example.org", "a@b@example.org"],
        "inner_space": ["a\tb@example"],
        "domain": [
            "a@",
            "a@example",
            "a@.org",
            "a@example..org",
            "a@example.org.",
            "x" * 300 + "@example",
        ],
        "too_long": ["x" * 243 + "@example.org"],
    }
    assert_rule_outputs(
        spark,
        text.email_problem,
        {
            email: problem
            for problem, emails in emails_by_problem.items()
            for email in emails
        },
    )


def test_zip_and_street_key_normalization(spark):
    assert_rule_outputs(
        spark,
        text.zip_key,
        {" 501 -12": "00501", "123456": "123456", "-1": None, " ": None, None: None},
    )
    assert_rule_outputs(spark, text.street_key, {" 1  MAIN\r\nSt\t": "1 main st"})


def test_integer_parsing_is_strict(spark):
    cases = {" +007\n": 7, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    assert_rule_outputs(
        spark,
        numbers.integer,
        cases
        | dict.fromkeys(["12.0", "1e3", str(2**63), "1 2", "-", "٣", "\x001", None]),
    )


def test_whole_number_parsing_preserves_precision(spark):
    def reference_whole_number(value):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip()):
            return None
        number = Fraction(value)
        return (
            int(number)
            if number.denominator == 1 and -(2**63) <= number < 2**63
            else None
        )

    cases = {
        "9007199254740993": 9007199254740993,
        "9.223372036854775807e18": 2**63 - 1,
        "9.223372036854775808e18": None,
        "-9223372036854775808.0": -(2**63),
        "1." + "0" * 50 + "1": None,
        "1" + "0" * 50 + "e-50": 1,
        "0e99999999999999999999": 0,
        "1e99999999999999999999": None,
        "1e2147483647": None,
        "Infinity": None,
        None: None,
    }
    random_values = random_texts(list("0012..eE+- "), 6)
    assert_rule_outputs(
        spark,
        numbers.whole_number,
        cases | {value: reference_whole_number(value) for value in random_values},
    )


_DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M",
    "%Y-%m-%dT%H:%M:%S",
    "%Y/%m/%d",
    "%m/%d/%Y",
    "%m/%d/%Y %H:%M",
    "%m/%d/%Y %H:%M:%S",
    "%m/%d/%Y %I:%M %p",
    "%m/%d/%Y %I:%M:%S %p",
    "%m-%d-%Y",
    "%d/%m/%Y",
    "%B %d, %Y",
    "%b %d, %Y",
    "%d-%b-%Y",
)


def reference_parse_date(value: str) -> datetime | None:
    value, formats = value.strip(), _DATE_FORMATS
    if re.fullmatch(r"\d{8}", value):
        formats = ["%Y%m%d"]
    elif re.fullmatch(r"\d\d?/\d\d?/\d\d", value):
        value = value[:-2] + ("20" if value[-2:] < "60" else "19") + value[-2:]
        formats = ["%m/%d/%Y"]
    for date_format in formats:
        try:
            parsed = datetime.strptime(value, date_format)
        except ValueError:
            continue
        return parsed if 1678 <= parsed.year <= 2261 else None
    return None


def test_parse_time_matches_strptime_across_formats(spark):
    rng = random.Random(3)
    years = [
        "2024",
        "2023",
        "1900",
        "1677",
        "1678",
        "2261",
        "2262",
        "00",
        "59",
        "60",
        "024",
    ]
    months = ["2", "02", "12", "13", "0", "FEB", "february", "May", "Sept"]
    days = ["1", "09", "12", "29", "31", "32", "00"]
    templates = [
        "{y}-{m}-{d}",
        "{y}/{m}/{d}",
        "{m}/{d}/{y}",
        "{m}-{d}-{y}",
        "{d}-{m}-{y}",
        "{m} {d}, {y}",
        "{y}{m}{d}",
    ]
    times = [
        " 0:05",
        " 23:59:59",
        "T7:08",
        " 24:00",
        " 1:60",
        " 12:30 am",
        " 12:30:01 PM",
        " 01:07 pm",
        " 13:00 PM",
    ]
    values = {
        rng.choice(["{}", "{}", " {}\n"]).format(
            template.format(y=year, m=month, d=day) + time
        )
        for year, month, day, template in itertools.product(
            years, months, days, templates
        )
        for time in ("", *rng.sample(times, 2))
    }
    assert evaluate_rule(spark, dates.parse_time, values) == {
        value: reference_parse_date(value) for value in values
    }


def test_parse_time_preserves_timestamp_in_dst_gap(spark):
    assert_rule_outputs(
        spark, dates.parse_time, {"3/10/2024 2:30": datetime(2024, 3, 10, 2, 30)}
    )


def test_two_digit_year_pivot_is_configurable(spark):
    cases = {"3/5/29": datetime(2029, 3, 5), "3/5/30": datetime(1930, 3, 5)}
    assert_rule_outputs(
        spark, lambda value: dates.parse_time(value, first_short_year=1930), cases
    )


def test_parse_time_accepts_additional_formats(spark):
    cases = {
        " 5.3.2024": datetime(2024, 3, 5),
        "5/3/2024": datetime(2024, 5, 3),
        "30.2.2024": None,
        "5.3.24x": None,
    }
    assert_rule_outputs(
        spark, lambda value: dates.parse_time(value, other_formats=["d.M.yyyy"]), cases
    )


def test_standard_date_is_non_null_and_idempotent(spark):
    cases = {
        "13/5/2024": "05-13-2024",
        "3/5/68": "03-05-1968",
        "03-05-1968": "03-05-1968",
        "1678-1-1": "01-01-1678",
    }
    assert_rule_outputs(
        spark,
        dates.standard_date,
        cases | dict.fromkeys(["12/31/9999", "2/30/2024", "45123", None], ""),
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r\n\r\n"])
def test_csv_parsing_matches_csv_module(spark, ending):
    rng = random.Random(5)
    cells = sorted(random_texts(["a", "é", ",", '"', "\n", "\r\n", " ", ""], 4, 300))
    tables = [
        [rng.choices(cells, k=rng.randint(1, 4)) for _ in range(rng.randrange(5))]
        for _ in range(300)
    ]
    tables.append([['"' * 20_000, "x" * 100_000]])
    files = {support.to_csv_text(table, ending) for table in tables}

    def parse_csv(content):
        fields_expr = f"transform({csv_text.fields('record')}, field -> {csv_text.unescape_field('field')})"
        return f"transform({csv_text.records(content)}, record -> {fields_expr})"

    expected = {
        file: list(filter(None, csv.reader(io.StringIO(file, newline=""))))
        for file in files
    }
    assert evaluate_rule(spark, parse_csv, files) == expected
    field_counts = {
        file: [len(record) for record in records] for file, records in expected.items()
    }
    assert evaluate_rule(spark, csv_text.record_widths, files) == field_counts


def test_duplicate_names_get_numeric_suffixes(spark):
    cases = {
        "a,b,a,A,a": ["a", "b", "a.1", "A", "a.2"],
        "a.1,a,a": ["a.1", "a", "a.1"],
        ",": ["", ".1"],
    }
    assert_rule_outputs(
        spark,
        lambda names: csv_text.suffix_duplicate_names(f"split({names}, ',')"),
        cases,
    )
