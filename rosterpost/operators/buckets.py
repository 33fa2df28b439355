"""Temporary bucketed tables that Spark can group and join on the bucket key without a shuffle.

Wide text rows are much smaller in compressed Parquet than in shuffle files, and a stored table can be
reused across jobs. However, each bucket is read by a single task, so hot keys are split out and go
through a regular shuffle, which can distribute them across tasks.
"""

import math
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterpost.functions.sql import Constant, is_in, quote
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import MAX_HOT_KEYS, ROWS_PER_LANE
from rosterpost.workspace import create_temp_folder

ROWS_PER_BUCKET = 500_000
# Each task writes one file per bucket, so more buckets than this would produce too many small files.
MAX_BUCKETS = 256

_MIN_ROWS_PER_TASK = 20_000
_SAMPLED_SHARE = 0.002
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 9,
    "parquet.writer.version": "v2",
}


class KeyedTable(NamedTuple):
    """A stored table's splittable scan (``rows``), bucketed scan (``in_buckets``) and hot keys (``crowded``)."""

    key: str
    rows: DataFrame
    in_buckets: DataFrame
    crowded: frozenset[Constant]


class SkewSplit(NamedTuple):
    """Several tables filtered to the same keys: either the hot keys or all the others."""

    tables: list[DataFrame]
    is_crowded: bool


def count_buckets(
    spark: SparkSession, n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET
) -> int | None:
    """Return a bucket count sized for memory and parallelism, or None if more than ``MAX_BUCKETS`` are needed."""
    min_buckets = max(math.ceil(n_rows / rows_per_bucket), 1)
    if min_buckets > MAX_BUCKETS:
        return None
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        min_buckets,
        min(
            math.ceil(min_buckets / n_cores) * n_cores,
            n_rows // _MIN_ROWS_PER_TASK,
            MAX_BUCKETS,
        ),
    )


def coalesce_scan(df: DataFrame, n_buckets: int | None) -> DataFrame:
    """Coalesce a scan to the larger of the bucket and core counts, to limit the number of bucket files."""
    return (
        df.coalesce(max(n_buckets, df.sparkSession.sparkContext.defaultParallelism))
        if n_buckets
        else df
    )


def _sample_hot_keys(df: DataFrame, key: str) -> frozenset[Constant]:
    """Estimate from a sample which keys have too many rows for one task. This affects only load balancing."""
    counts = aggregate(
        df.selectExpr(f"{quote(key)} AS value").sample(_SAMPLED_SHARE, 0),
        ["value"],
        n="count(*)",
    )
    hot_key_rows = (
        counts.filter(f"n > {ROWS_PER_LANE * _SAMPLED_SHARE}")
        .orderBy(F.desc("n"))
        .take(MAX_HOT_KEYS)
    )
    return frozenset(row.value for row in hot_key_rows)


def store_by(df: DataFrame, key: str, n_buckets: int | None) -> KeyedTable:
    """Materialize ``df`` as a temporary table bucketed by ``key``. Without buckets, Spark shuffles it as needed."""
    spark = df.sparkSession
    folder = create_temp_folder(spark, "table")
    table_name = f"rosterpost_{uuid.uuid4().hex}"
    writer = df.write.options(**_COMPACT_PARQUET_OPTIONS)
    if n_buckets:
        # Sorting lets scans skip a hot key's pages, and makes delta encoding more compact than dictionary encoding.
        writer = (
            writer.bucketBy(n_buckets, key)
            .sortBy(key)
            .option(f"parquet.enable.dictionary#{key}", False)
        )
    writer.saveAsTable(table_name, "parquet", path=folder)
    try:
        bucketed_df = spark.table(table_name)
    finally:
        # The DataFrame retains the bucket spec, and dropping an external table leaves its files in place.
        spark.sql(f"DROP TABLE {table_name}")
    unbucketed_df = spark.read.schema(bucketed_df.schema).parquet(folder)
    return KeyedTable(
        key, unbucketed_df, bucketed_df, _sample_hot_keys(unbucketed_df, key)
    )


def split_hot_keys(
    tables: Sequence[KeyedTable], also: Iterable[Constant] = ()
) -> list[SkewSplit]:
    """Split tables with the same bucket key into a bucketed part and, if any table has hot keys, a hot-key part.

    Per-key operations can run on each part separately and the results can be unioned. ``also`` lists
    additional keys to treat as hot, such as those with few rows but a high join fan-out.
    """
    key = quote(tables[0].key)
    hot_keys = set(also).union(*(table.crowded for table in tables))
    # File size is a poor estimate of in-memory size, so force a sort-merge join to prevent a broadcast.
    bucketed_dfs = [table.in_buckets.hint("merge") for table in tables]
    if not hot_keys:
        return [SkewSplit(bucketed_dfs, is_crowded=False)]
    in_hot_keys = is_in(key, sorted(hot_keys - {None}))
    if None in hot_keys:
        is_hot, is_regular = (
            f"{key} IS NULL OR {in_hot_keys}",
            f"{key} IS NOT NULL AND NOT {in_hot_keys}",
        )
    else:
        is_hot, is_regular = in_hot_keys, f"{key} IS NULL OR NOT {in_hot_keys}"
    return [
        SkewSplit([df.filter(is_regular) for df in bucketed_dfs], is_crowded=False),
        SkewSplit([table.rows.filter(is_hot) for table in tables], is_crowded=True),
    ]
