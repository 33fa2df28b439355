"""Write mailing lists as CSV with the mailing service's headers, and read them back."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterpost.functions.sql import is_in, literal, literals
from rosterpost.operators.clean import fill_defaults
from rosterpost.operators.columns import rename_columns, union_all
from rosterpost.operators.grouping import aggregate
from rosterpost.plans.audiences import (
    AUDIENCES,
    DATE_COLUMNS,
    NAME_COLUMNS,
    PERSONAL,
    WORK,
    Audience,
)
from rosterpost.plans.lists import SAMPLE_SEED, ListParts
from rosterpost.sources.csv_files import read_header, read_written_csv, write_csv
from rosterpost.sources.header_map import HeaderMap
from rosterpost.sources.releases import Releases
from rosterpost.workspace import run_concurrently, with_settings

SAMPLE = "sample"

_LOCAL_PARTITION_COLUMN = "for_local"
_MIN_ROWS_PER_FILE = 1_000
_MAX_OPEN_FILES = 128
_LIST_COUNTS = {
    "n_rows": "count(*)",
    "n_emails": "count(DISTINCT email)",
    "n_members": "count(DISTINCT member_id)",
}


def validate_header_map(
    header_map: HeaderMap, audiences: Sequence[Audience] = AUDIENCES
) -> None:
    """Fail fast if the header map references columns that are missing from the lists."""
    header_map.require({audience.name: audience.columns for audience in audiences})


def _repartition_small_locals(df: DataFrame) -> DataFrame:
    """Repartition the rows of small locals to avoid small files, without shuffling large locals.

    Row counts come from a column-pruned scan and affect only the number of output files. Locals outside the
    largest ``_MAX_OPEN_FILES`` are rebalanced with the small ones; the rebalance splits any oversized partition.
    """
    sizes = (
        aggregate(df, [_LOCAL_PARTITION_COLUMN], n_rows="count(*)")
        .orderBy(F.desc("n_rows"))
        .take(_MAX_OPEN_FILES + 1)
    )
    large_locals = [
        local
        for local, n_rows in sizes[:_MAX_OPEN_FILES]
        if n_rows >= _MIN_ROWS_PER_FILE
    ]
    if len(large_locals) == len(sizes):
        return df
    is_large = is_in(_LOCAL_PARTITION_COLUMN, large_locals)
    return df.filter(is_large).union(
        df.filter(f"NOT {is_large}").hint("rebalance", _LOCAL_PARTITION_COLUMN)
    )


def _with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers, one per local, to avoid a sort that may spill to disk."""
    # Spark falls back to a sort-based write as soon as a task reaches this many open files.
    return with_settings(
        df, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES + 1)}
    )


def write_list(
    df: DataFrame,
    audience: Audience,
    header_map: HeaderMap,
    path: str,
    by_local: bool = False,
) -> None:
    """Write a list as CSV with its mapped headers, partitioned by local if ``by_local`` is set.

    A small local is written to a single file. A large local gets one file per task that holds its rows.
    """
    if by_local:
        partition_expr = (
            f"coalesce(string(local_code), 'none') AS {_LOCAL_PARTITION_COLUMN}"
        )
        df = _with_concurrent_writers(
            _repartition_small_locals(df.selectExpr("*", partition_expr))
        )
    renamed = rename_columns(
        df, header_map.headers(audience.name), f"the {audience.name} list"
    )
    write_csv(renamed, path, partition_by=[_LOCAL_PARTITION_COLUMN] if by_local else [])


def read_list(
    spark: SparkSession, audience: Audience, header_map: HeaderMap, path: str
) -> DataFrame:
    """Read a list back from CSV, restoring its internal column names and types."""
    df = read_written_csv(
        spark, path, audience.types, header_map.headers(audience.name)
    )
    return fill_defaults(df, [*NAME_COLUMNS, *DATE_COLUMNS], "")


def read_both_lists(
    spark: SparkSession, header_map: HeaderMap, folder: str
) -> DataFrame:
    """Read and union the lists written by :func:`write_both_lists`, adding a ``list_name`` column."""
    return union_all(
        read_list(spark, audience, header_map, f"{folder}/{audience.name}").selectExpr(
            f"{literal(audience.name)} AS list_name", *WORK.columns
        )
        for audience in AUDIENCES
    )


def write_both_lists(
    parts: ListParts,
    header_map: HeaderMap,
    folder: str,
    by_local: bool = False,
    sample_size: int = 0,
    seed: int = SAMPLE_SEED,
) -> None:
    """Concurrently write ``personal``, ``work`` and, if ``sample_size`` is nonzero, ``sample`` under ``folder``."""

    def write_full_list(audience: Audience) -> None:
        write_list(
            parts.finished_list(audience),
            audience,
            header_map,
            f"{folder}/{audience.name}",
            by_local,
        )

    def write_sample() -> None:
        write_list(
            parts.sample(PERSONAL, sample_size, seed),
            PERSONAL,
            header_map,
            f"{folder}/{SAMPLE}",
        )

    writes = [partial(write_full_list, audience) for audience in AUDIENCES]
    run_concurrently(
        parts.sites.sparkSession, [*writes, write_sample] if sample_size else writes
    )


def describe_outputs(
    spark: SparkSession, header_map: HeaderMap, folder: str
) -> DataFrame:
    """Return the header row and summary counts for both written lists and the sample."""
    counts = _LIST_COUNTS | {
        "n_with_phone": "count(cell_phone)",
        "n_with_street": "count(street)",
    }
    outputs = [(audience.name, audience, counts) for audience in AUDIENCES]
    outputs.append((SAMPLE, PERSONAL, {"n_rows": "count(*)"}))
    return union_all(
        aggregate(
            read_list(spark, audience, header_map, f"{folder}/{name}"),
            [],
            output=literal(name),
            headers=f"array({literals(read_header(spark, f'{folder}/{name}'))})",
            **measures,
        )
        for name, audience, measures in outputs
    )


def count_by_local(both_lists: DataFrame) -> DataFrame:
    """Count rows, distinct emails and distinct members per list and local."""
    return aggregate(both_lists, ["list_name", "local_code"], **_LIST_COUNTS)


def publish_table(
    df: DataFrame, releases: Releases, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a DataFrame as a new CSV release and read it back, filling null names with empty strings."""
    with releases.publish() as folder:
        write_csv(df, folder, partition_by)
    written = read_written_csv(df.sparkSession, folder, dict(df.dtypes))
    return fill_defaults(written, NAME_COLUMNS, "")
