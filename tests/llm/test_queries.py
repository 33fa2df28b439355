"""Tests for the built-in queries and the pipeline on sample and empty tables."""

import re
import zlib
from collections import Counter
from pathlib import Path
from statistics import mean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterpost import llm
from rosterpost.llm import frames, queries, stages
from rosterpost.llm.decontamination import flag_contamination
from rosterpost.llm.licenses import scan_licenses
from rosterpost.queries.statements import sql_statements
from tests.support import bag, physical_plan

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
STATEMENTS = sql_statements(Path(llm.__file__).with_name("sql"))
QUERIES = [
    queries.source_mix,
    queries.url_verdicts,
    queries.embedding_duplicates,
    queries.shingle_groups,
    queries.quality_scores,
    queries.token_lengths,
    queries.toxicity_scores,
    queries.byte_shards,
    queries.benchmark_leaks,
]
STAGES = [
    stages.keep_good_quality,
    stages.keep_one_per_group,
    stages.keep_uncontaminated,
    stages.mix_sources,
    stages.cut_shards,
]


def name_of(function) -> str:
    return function.__name__


def copy_tables(source: str, target: Path, **transforms) -> str:
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            transforms[name](table) if name in transforms else table,
            target / f"{name}.parquet",
        )
    return str(target)


@pytest.fixture(scope="module")
def no_rows(small, tmp_path_factory) -> str:
    return copy_tables(
        small,
        tmp_path_factory.mktemp("no-rows"),
        **dict.fromkeys(TABLES, lambda table: table[:0]),
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, "url_verdicts"),
        (queries.embedding_duplicates, "embedding_duplicates"),
        (queries.shingle_groups, "shingle_groups"),
        (queries.byte_shards, "shard_places"),
    ],
)
def test_query_matches_reference_sql(spark, small, query, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{small}/{name}.parquet").create_view(name)
        expected = connection.sql(STATEMENTS[statement]).to_arrow_table()
    assert bag(query(spark, small).select(expected.column_names)) == bag(
        expected.to_pylist()
    )


@pytest.mark.parametrize("query", QUERIES, ids=name_of)
def test_query_returns_no_rows_for_empty_tables(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


@pytest.mark.parametrize("query", QUERIES[3:], ids=name_of)
def test_query_handles_invalid_utf8(spark, small, tmp_path, query):
    def append_invalid_utf8(documents: pa.Table) -> pa.Table:
        # Simulate corruption: every text ends with a truncated multi-byte character.
        texts = pa.array(
            [
                text.encode() + b" \xff \xe2\x80"
                for text in documents["text"].to_pylist()
            ]
        )
        return documents.set_column(1, "text", texts.view(pa.string()))

    assert (
        len(
            query(
                spark, copy_tables(small, tmp_path, documents=append_invalid_utf8)
            ).collect()
        )
        == 200
    )


def test_license_scan_and_pipeline_handle_empty_tables(spark, no_rows):
    assert scan_licenses(
        queries.read_table(spark, no_rows, "documents").selectExpr(
            "source AS path", "text"
        )
    ).isEmpty()
    assert stages.run_stages(
        spark, no_rows, zip(map(name_of, STAGES), STAGES)
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium, tmp_path, query, column
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    def flip_held_out_labels(labels: pa.Table) -> pa.Table:
        rows = [
            row | {column: row[column] ^ is_held_out(row["doc_id"])}
            for row in labels.to_pylist()
        ]
        return pa.Table.from_pylist(rows[::-1], labels.schema)

    labels = {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{medium}/labels.parquet").to_pylist()
    }
    rows = query(spark, medium).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            )
            >= 0.85
        )
    assert bag(
        query(spark, copy_tables(medium, tmp_path, labels=flip_held_out_labels))
    ) == bag(rows)


def test_license_scan_mixing_and_sharding_avoid_python_udfs_and_cross_joins(
    spark, small, monkeypatch
):
    plans, materialize = [], frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    files = queries.read_table(spark, small, "documents").selectExpr(
        "source AS path", "text"
    )
    results = (
        scan_licenses(files),
        queries.source_mix(spark, small),
        queries.byte_shards(spark, small),
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
        "".join([*plans, *map(physical_plan, results)]),
    )


def test_each_stage_consumes_previous_stage_output(spark, small, tmp_path):
    def add_edge_cases(documents: pa.Table) -> pa.Table:
        rows = documents.to_pylist()
        edge_case_rows = [
            rows[0],
            rows[1] | {"doc_id": None},
            {"doc_id": 900},
            {"doc_id": 901, "text": ""},
            {},
        ]
        documents = pa.Table.from_pylist(rows + edge_case_rows, documents.schema)
        return documents.append_column("score", documents["lang"]).append_column(
            "size", documents["lang"]
        )

    def capture_input(stage):
        return lambda session, docs, folder: inputs.append(docs) or stage(
            session, docs, folder
        )

    inputs = []
    folder = copy_tables(small, tmp_path, documents=add_edge_cases)
    sharded = stages.run_stages(
        spark, folder, ((name_of(stage), capture_input(stage)) for stage in STAGES)
    )
    raw, filtered, deduplicated, decontaminated, mixed = map(bag, inputs)
    assert all(docs.dtypes == inputs[0].dtypes for docs in inputs)
    assert (
        raw > filtered > deduplicated > decontaminated
        and decontaminated.total() > 0.7 * raw.total()
    )
    assert (
        max(Counter(row[1] for row in deduplicated.elements() if row[1]).values()) == 1
    )
    assert (
        flag_contamination(inputs[3], queries.read_table(spark, folder, "benchmark"))
        .where("contaminated")
        .isEmpty()
    )

    def count_words(rows: Counter) -> int:
        return sum(len((row[1] or "").split()) for row in rows.elements())

    assert mixed <= decontaminated + decontaminated and count_words(
        mixed
    ) == pytest.approx(1.5 * count_words(decontaminated), rel=0.05)
    assert bag(sharded.select(inputs[0].columns)) == mixed and {
        row.shard for row in sharded.collect()
    } == set(range(8))
