"""Tests for reading exports and lookup tables from CSV files. All data is synthetic."""

import pytest
from pyspark.errors import PySparkException

from rosterpost.functions.csv_text import BYTE_ORDER_MARK
from rosterpost.operators.columns import MissingColumnsError
from rosterpost.sources.csv_files import (
    CsvTable,
    TruncatedFileError,
    read_written_csv,
    write_csv,
)
from rosterpost.sources.input_files import read_lookup
from rosterpost.sources.layouts import CONTRACTS, Field, Layout
from tests.support import bag, to_csv_text, make_df, read_csv_folder, settings

NOTES_LAYOUT = Layout(
    "notes", (Field("id", "No.", "bigint"), Field("note", "Note")), ordered=True
)
EDGE_CASE_VALUES = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "one\ntwo",
    "one\r\ntwo",
    "one\rtwo",
    " padded\t",
    "007",
    "#1",
    "a\\",
    '\\"',
    '\0"\0',
    "é𐐨",
]


def make_csv_table(spark, folder, *contents: str, **options) -> CsvTable:
    for i, content in enumerate(contents):
        (folder / f"{i}.csv").write_bytes(content.encode())
    return CsvTable(spark, str(folder), **options)


def read_in_file_order(table: CsvTable) -> list[tuple]:
    return [
        tuple(row)
        for row in table.read_export(NOTES_LAYOUT)
        .orderBy("row_no")
        .drop("row_no")
        .collect()
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r\n\r\n"])
def test_preserves_edge_case_values(spark, tmp_path, ending):
    rows = list(enumerate(EDGE_CASE_VALUES))
    content = BYTE_ORDER_MARK + to_csv_text(
        [(" No. ", "Note"), *rows, ("NULL", "N/A"), (" +7 ",)], ending
    )
    assert read_in_file_order(
        make_csv_table(spark, tmp_path, content, multi_line=True)
    ) == [*rows, (None, None), (7, None)]


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    ("records", "expected"),
    [
        (
            '1,a,5" x\n2,,y\n3,b,6" x\n4,d,z\n',
            [("1", "a", '5" x'), ("2", "", "y"), ("3", "b", '6" x'), ("4", "d", "z")],
        ),
        ('1,a""b\n', [("1", 'a""b', "")]),
        (
            '1,"a\r"\n2,"b\r"\r\n3,"c\r",\r\n4,d\r\n',
            [("1", "a\r", ""), ("2", "b\r", ""), ("3", "c\r", ""), ("4", "d", "")],
        ),
    ],
)
def test_preserves_unescaped_quotes_and_quoted_carriage_returns(
    spark, tmp_path, records, expected, multi_line
):
    table = make_csv_table(spark, tmp_path, f"a,b,c\n{records}", multi_line=multi_line)
    assert bag(table.read_text(dict(zip("abc", "abc")))) == bag(expected)


def test_skips_empty_lines_before_header(spark, tmp_path):
    assert read_in_file_order(
        make_csv_table(spark, tmp_path, "\n\r\n" * 40 + "No.,Note\n1,a\n")
    ) == [(1, "a")]


def test_resolves_headers_and_detects_missing_columns_per_file(spark, tmp_path):
    files = ["No.,Note\n1,a\n", "Note,Extra,No.\n2,x,3\n"]
    assert read_in_file_order(make_csv_table(spark, tmp_path, *files)) == [
        (1, "a"),
        (3, "2"),
    ]
    assert make_csv_table(spark, tmp_path, *files, "No.\n4\n").lacks(
        NOTES_LAYOUT.headers
    ) == {"Note"}


def test_resolves_columns_by_header_and_suffixes_duplicates(spark, tmp_path):
    content = (
        'Contract,"Extra,\nwide", Contract ,Short #,Contract\r\nref,x,name,1,third\r\n'
    )
    table = make_csv_table(spark, tmp_path, content, multi_line=True)
    assert table.headers == [
        "Contract",
        "Extra,\nwide",
        "Contract.1",
        "Short #",
        "Contract.2",
    ]
    assert bag(table.read_export(CONTRACTS)) == bag([(1, "ref", "name")])


@pytest.mark.parametrize("multi_line", [True, False])
def test_preserves_row_order_across_files_and_splits(spark, tmp_path, multi_line):
    rows = [(i * 7919 % 1000, "x" * 20) for i in range(1000)]
    files = [
        to_csv_text([NOTES_LAYOUT.headers, *part])
        for part in (rows[:10], rows[10:900], rows[900:])
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert (
            read_in_file_order(
                make_csv_table(spark, tmp_path, *files, multi_line=multi_line)
            )
            == rows
        )


def test_preserves_multi_line_fields_when_file_exceeds_split_size(spark, tmp_path):
    notes = [*EDGE_CASE_VALUES, "No.,Note\n\n" * 300, '"\n""\r\n"']
    rows = [(i * 7919 % 300, notes[i % len(notes)]) for i in range(300)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        files = (
            to_csv_text([NOTES_LAYOUT.headers, *part])
            for part in (rows[:280], rows[280:])
        )
        assert (
            read_in_file_order(make_csv_table(spark, tmp_path, *files, multi_line=True))
            == rows
        )


@pytest.mark.parametrize(
    "records", ['1,a\n2,"cut\n3,c\n4,d\n', '1,"a\nb"\n2,"cut', '1,5" pipe\n2,b\n']
)
@pytest.mark.parametrize("split_bytes", ["8", "128MB"])
def test_rejects_unbalanced_quotes_regardless_of_split_size(
    spark, tmp_path, records, split_bytes
):
    split_conf = {"spark.sql.files.maxPartitionBytes": split_bytes}
    with settings(spark, split_conf), pytest.raises(TruncatedFileError, match="1.csv"):
        make_csv_table(
            spark, tmp_path, "No.,Note\n", f"No.,Note\n{records}", multi_line=True
        )


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    ("records", "message"),
    [
        ("1,a\n12.0,b\n", "No. is not an integer: 12.0"),
        ("1,a,b\n", "more fields than its header"),
        ("1,a,,b\n", "more fields than its header"),
        ('1,"a",,\n', "more fields than its header"),
        ('1,5" x\n2,"cut\n3,c\n', "quotes do not close"),
        ('1,"cut\n2,"b\n', "quotes do not close"),
    ],
)
def test_malformed_file_fails_even_if_invalid_column_is_not_selected(
    spark, tmp_path, records, message, multi_line
):
    table = make_csv_table(
        spark, tmp_path, f"No.,Note\n{records}", multi_line=multi_line
    )
    with pytest.raises(PySparkException, match=message):
        table.read_export(NOTES_LAYOUT).select("note").filter("note = 'a'").collect()


def test_embedded_newline_fails_without_multi_line_option(spark, tmp_path):
    with pytest.raises(PySparkException, match="multi-line"):
        read_in_file_order(make_csv_table(spark, tmp_path, 'No.,Note\n1,"a\n2,b"\n'))


def test_empty_file_reports_all_columns_missing(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match=r"\['No.', 'Note'\]"):
        make_csv_table(spark, tmp_path, "").read_export(NOTES_LAYOUT)


def test_lookup_reads_keys_and_null_tokens_as_literal_strings(spark, tmp_path):
    table = make_csv_table(
        spark, tmp_path, BYTE_ORDER_MARK + 'from,to\r\n07,NA\r\n"a, b",K\r\n'
    )
    assert bag(read_lookup(table, "unit")) == bag(
        [("unit", "07", "NA"), ("unit", "a, b", "K")]
    )


def test_writes_standard_csv_that_round_trips(spark, tmp_path):
    df = make_df(
        spark,
        [(text, text) for text in [*EDGE_CASE_VALUES, None]],
        "a string, b string",
    )
    write_csv(df.toDF("Street, Home", "No."), str(tmp_path / "out"))
    header, records = read_csv_folder(tmp_path / "out")
    assert header == ["Street, Home", "No."]
    assert bag(records) == bag((text, text) for text in [*EDGE_CASE_VALUES, ""])
    assert bag(read_written_csv(spark, str(tmp_path / "out"), dict(df.dtypes))) == bag(
        df
    )
