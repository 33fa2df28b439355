"""Test helpers for building small tables and comparing results."""

import csv
import io
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rosterpost.queries.statements import sql_statements
from rosterpost.sources import layouts

STATEMENTS = sql_statements()

SCHEMAS = {
    layout.name: layout.schema for layout in (*layouts.EXPORTS, layouts.PRIOR_CONTACTS)
} | {
    "export_files": layouts.FILES_SCHEMA,
    "match_reviews": layouts.REVIEWS_SCHEMA,
    "code_maps": ", ".join(f"{column} string" for column in layouts.CODE_MAP_COLUMNS),
    "header_map": ", ".join(
        f"{column} string" for column in layouts.HEADER_MAP_COLUMNS
    ),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted fields are null, except ``row_no``, which counts from 1."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [{"row_no": row_no} | row for row_no, row in enumerate(records, start=1)],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list) -> str:
    """Write every table in ``SCHEMAS`` to ``folder`` as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_named_sql(folder: str, name: str) -> list[dict]:
    """Run one of the library's named SQL statements in DuckDB and return its rows."""
    return run_sql(folder, STATEMENTS[name]).to_pylist()


def _hashable(value):
    if isinstance(value, dict):
        return _hashable(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(
        map(_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_matches_sql(result: DataFrame, folder: str, statement: str) -> None:
    expected = run_sql(folder, statement)
    assert result.columns == expected.column_names
    assert bag(result) == bag(expected.to_pylist())


def to_csv_text(
    records: Iterable[Iterable],
    line_terminator: str = "\r\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        records
    )
    return buffer.getvalue()


def read_csv_folder(folder: str | Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and combined records of the CSV files in ``folder``. All files must share one header."""
    headers, records = set(), []
    for path in Path(folder).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return list(header), records


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, start=1):
            costs.append(
                min(prev_costs[j] + 1, costs[j - 1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
