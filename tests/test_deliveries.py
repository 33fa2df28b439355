"""Tests for validating and loading delivered files. All data, including the malformed files, is synthetic."""

import random
from datetime import datetime

from rosterpost.functions.csv_text import BYTE_ORDER_MARK
from rosterpost.plans.intake import validate_files, detect_schema_drift
from rosterpost.queries.deliveries import load_contact_files
from rosterpost.sources.deliveries import split_records
from rosterpost.sources.layouts import CONTRACTS, ENROLMENTS, FILES_SCHEMA, SITES
from tests.support import bag, make_df


def make_files_df(spark, export_name: str, *contents: str):
    rows = [
        (file_id, export_name, datetime(2026, 1, 1), content)
        for file_id, content in enumerate(contents)
    ]
    return make_df(spark, rows, FILES_SCHEMA)


def test_validate_files_assigns_first_matching_status(spark):
    valid_csv = (
        BYTE_ORDER_MARK + '" Contract",Short #,Contract\r\n\r\na,1\n \n"b\n",2,c,d'
    )
    files_df = make_files_df(
        spark,
        CONTRACTS.name,
        valid_csv,
        'Contract\n"cut',
        BYTE_ORDER_MARK + "\r\n",
        "Contract\nx",
        valid_csv,
    )
    assert bag(validate_files(files_df).drop("export_name")) == bag(
        [
            (0, "ok", [], 3, 2, 1, None),
            (1, "cut_off", [], 0, 0, 0, None),
            (2, "empty", [], 0, 0, 0, None),
            (3, "missing_columns", ["Contract.1", "Short #"], 1, 0, 0, None),
            (4, "ok", [], 3, 2, 1, 0),
        ]
    )


def test_invalid_record_is_quarantined_with_leftmost_error_and_raw_text(spark):
    header = ",".join(
        [
            "Policy Group Code",
            *(name for name in SITES.headers if name != "Policy Group Code"),
        ]
    )
    records = ['"1""",12.0', "N/A, 9223372036854775808", "x" + "," * 8, '"NULL", -07 ']
    parsed_df = split_records(
        make_files_df(spark, SITES.name, "\n".join([header, *records]))
    )
    assert bag(
        parsed_df.select("record_no", "reason", "header", "bad_value", "record")
    ) == bag(
        [
            (1, "bad_integer", "Policy Group Code", '1"', records[0]),
            (2, "bad_integer", "Job ID", " 9223372036854775808", records[1]),
            (3, "too_many_fields", None, None, records[2]),
            (4, None, None, None, None),
        ]
    )
    assert bag(
        parsed_df.filter("reason IS NULL").select("policy_group", "job_id", "street")
    ) == bag([(None, -7, None)])


def test_fuzzed_content_causes_no_failures_or_record_loss(spark):
    rng = random.Random(10)
    tokens = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\r",
        "1",
        " ",
        "\\",
        "\0",
        "$1",
        "é",
        BYTE_ORDER_MARK,
    ]
    prefixes = ["", "Short #,Program Active\n"]
    contents = [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randrange(30)))
        for _ in range(2000)
    ]
    files_df = make_files_df(spark, ENROLMENTS.name, *contents)
    accepted_files = [
        file for file in validate_files(files_df).collect() if file.status == "ok"
    ]
    expected_keys = [
        (file.file_id, i + 1) for file in accepted_files for i in range(file.n_records)
    ]
    assert expected_keys and bag(
        row[:2] for row in split_records(files_df).collect()
    ) == bag(expected_keys)
    assert detect_schema_drift(files_df).collect()


def test_schema_drift_ignores_whitespace_quoting_and_bom(spark):
    files_df = make_files_df(
        spark, "any", "a,b", BYTE_ORDER_MARK + '"a", b\r\n', "", "b,c,a", "b,a,a"
    )
    drift_df = detect_schema_drift(files_df).drop("export_name")
    assert bag(drift_df) == bag(
        [(3, 1, ["c"], [], True), (4, 3, ["a.1"], ["c"], False)]
    )


def test_load_contact_files_is_idempotent(spark, awkward, tmp_path):
    first, second = (
        bag(load_contact_files(spark, awkward, str(tmp_path))) for _ in range(2)
    )
    assert first and second == first
