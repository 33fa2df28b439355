"""Publish successive runs to one output location and report on the release served after each."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rosterpost.functions.sql import literal, literals
from rosterpost.operators.buckets import (
    KeyedTable,
    count_buckets,
    coalesce_scan,
    split_hot_keys,
    store_by,
)
from rosterpost.operators.columns import MissingColumnsError, union_all
from rosterpost.operators.grouping import aggregate
from rosterpost.plans import publishing
from rosterpost.plans.audiences import AUDIENCES, PERSONAL
from rosterpost.plans.lists import SAMPLE_SEED, SAMPLE_SIZE, ListParts
from rosterpost.sources.csv_files import read_written_csv
from rosterpost.sources.input_files import InputFiles
from rosterpost.sources.releases import Release, Releases, read_parquet_folders

_OUTPUTS = {audience.name: audience for audience in AUDIENCES} | {
    publishing.SAMPLE: PERSONAL
}
_EMAILS_PER_BUCKET = 2_000_000


def publish_run(
    inputs: InputFiles,
    releases: Releases,
    run_no: int | None = None,
    seed: int = SAMPLE_SEED,
) -> str:
    """Atomically publish both lists and the sample, and return the release folder."""
    publishing.validate_header_map(inputs.header_map)
    parts = ListParts.prepare(inputs, inputs.codes, AUDIENCES)
    with releases.publish(run_no) as folder:
        publishing.write_both_lists(
            parts, inputs.header_map, folder, sample_size=SAMPLE_SIZE, seed=seed
        )
    return folder


def _served_emails(
    spark: SparkSession, release: Release | None, earlier: KeyedTable | None = None
) -> KeyedTable:
    """Load the ``output`` and ``email`` of each record in the release, with ``n_rows`` set to 1.

    Records served in ``earlier`` are included with a null ``n_rows``, so both releases share one bucketed table.
    """
    dfs = [
        read_parquet_folders(spark, [], "output string, email string, n_rows bigint")
    ]
    if earlier is not None:
        dfs.append(earlier.rows.filter("n_rows IS NOT NULL").drop("n_rows"))
    n_rows = dfs[-1].count()
    if release is not None:
        for name, audience in _OUTPUTS.items():
            written = read_written_csv(spark, f"{release.path}/{name}", audience.types)
            dfs.append(
                written.selectExpr(
                    f"{literal(name)} AS output", "email", "1L AS n_rows"
                )
            )
        n_rows += spark.read.text(
            [f"{release.path}/{name}" for name in _OUTPUTS]
        ).count()
    n_buckets = count_buckets(spark, n_rows, _EMAILS_PER_BUCKET)
    return store_by(
        union_all(coalesce_scan(df, n_buckets) for df in dfs), "email", n_buckets
    )


def _compare_releases(served: KeyedTable) -> DataFrame:
    """Count rows, distinct emails and removed emails per output, including empty outputs."""
    outputs = served.rows.sparkSession.sql(
        f"SELECT explode(array({literals(_OUTPUTS)})) AS output"
    )
    counts = (
        aggregate(*split.tables, ["output", "email"], n_rows="sum(n_rows)")
        for split in split_hot_keys([served])
    )
    emails = union_all([*counts, outputs])
    is_list = f"output <> {literal(publishing.SAMPLE)}"
    return aggregate(
        emails,
        ["output"],
        n_rows="coalesce(sum(n_rows), 0)",
        n_emails=f"CASE WHEN {is_list} THEN count_if(email IS NOT NULL AND n_rows > 0) END",
        n_gone=f"CASE WHEN {is_list} THEN count_if(email IS NOT NULL AND n_rows IS NULL) END",
    )


def publish_runs(
    spark: SparkSession,
    runs: Mapping[int, Mapping[str, str]],
    output: str,
    multi_line: bool = False,
) -> DataFrame:
    """Attempt to publish each run, and report on the release served afterwards.

    ``runs`` maps run numbers to input paths. A run with missing input columns is ``refused`` before it writes
    anything, so the previous release stays current. All counts are read from the served release's files.
    """
    releases = Releases(spark, output)
    served = _served_emails(spark, releases.served())
    reports = []
    for run_no, paths in runs.items():
        missing = []
        try:
            publish_run(
                InputFiles(spark, paths, multi_line=multi_line), releases, run_no
            )
        except MissingColumnsError as error:
            missing = sorted(
                f"{table}.{column}"
                for table, columns in error.missing.items()
                for column in columns
            )
        release = releases.served()
        served = _served_emails(spark, release, earlier=served)
        reports.append(
            _compare_releases(served).selectExpr(
                f"{run_no} AS run_no",
                "output",
                f"{literal('refused' if missing else 'published')} AS status",
                f"CAST(array({literals(missing)}) AS array<string>) AS missing_columns",
                f"int({literal(release and release.number)}) AS served_run",
                "* EXCEPT (output)",
            )
        )
    return union_all(reports)
