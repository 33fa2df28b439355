"""Contiguous shards of roughly equal byte size, computed from a global prefix sum in pure Spark SQL.

Rows are range-partitioned by sort key and materialized to fix the partition boundaries. Partition totals
give each partition's global offset, and a running sum within it gives each row's offset. The total byte
range is split evenly, and each row is assigned to the shard that contains its midpoint.

Shard boundaries are computed from the sizes alone and broadcast, so the full rows are shuffled only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterpost.llm.frames import pack_columns, settle, unpack_columns
from rosterpost.operators.columns import set_columns
from rosterpost.operators.grouping import aggregate

# Byte length of the text plus the record's trailing newline.
RECORD_BYTES = "bigint(coalesce(octet_length(text), 0)) + 1"


def _range_partition(df: DataFrame, size: str, order: Sequence[str]) -> DataFrame:
    sort_keys = {f"key_{index}": key for index, key in enumerate(order)}
    # Use the input partition id as the last sort key so that many identical rows can still be split up.
    packed = pack_columns(
        df,
        **sort_keys,
        size=f"greatest(bigint({size}), 0L)",
        origin="spark_partition_id()",
    )
    ordered = packed.orderBy(
        *(F.asc_nulls_last(key) for key in (*sort_keys, "size", "origin"))
    )
    return settle(
        ordered.selectExpr(
            "row",
            "size",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )


def _compute_shard_ranges(with_offsets: DataFrame, n_shards: int) -> DataFrame:
    """Return the position range (``low``, ``high``) per ``part`` and ``shard``, and the shard's start (``opening``).

    Partitions and shards are both contiguous, so the result has fewer rows than their combined count.
    """
    midpoint_shard = (
        f"CAST(2 * byte_offset + size AS decimal(20)) * {n_shards} div (2 * all_bytes)"
    )
    sharded = set_columns(
        with_offsets, shard=f"int(least({midpoint_shard}, {n_shards - 1}))"
    )
    ranges = aggregate(
        sharded, ["part", "shard"], low="min(position)", high="max(position)"
    )
    return settle(set_columns(ranges, opening="min(low) OVER (PARTITION BY shard)"))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: str = RECORD_BYTES,
    order: Sequence[str] = ("doc_id", "crc32(text)"),
    offsets: bool = True,
) -> DataFrame:
    """Add ``shard``, ``slot`` (consecutive from 0 within each shard) and the global ``byte_offset``.

    ``byte_offset`` requires a second shuffle of the rows; pass ``offsets=False`` to omit it.

    ``size`` and ``order`` are SQL expressions. Shards follow the sort order, nulls last, and each shard's
    byte size is within one row of an even split; a row larger than the target size may leave a shard empty.
    Tied and duplicate rows get adjacent slots, a null or negative size counts as 0, and empty input
    returns no rows. Input columns with the same name as an added column are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    partitioned = _range_partition(df, size, order)
    # One row per partition.
    partition_offsets = aggregate(
        partitioned,
        ["part"],
        n_bytes="sum(size)",
        n_rows="count(*)",
        first_place="min(place)",
    ).selectExpr(
        "part",
        "first_place",
        "sum(n_bytes) OVER (ORDER BY part) - n_bytes AS first_byte",
        "sum(n_rows) OVER (ORDER BY part) - n_rows AS first_row",
        "greatest(sum(n_bytes) OVER (), 1) AS all_bytes",
    )
    with_offsets = set_columns(
        partitioned.join(F.broadcast(settle(partition_offsets)), "part"),
        byte_offset="first_byte + sum(size) OVER (PARTITION BY part ORDER BY place ROWS UNBOUNDED PRECEDING) - size",
        position="first_row + place - first_place",
    )
    sharded = with_offsets.join(
        F.broadcast(_compute_shard_ranges(with_offsets, n_shards)), "part"
    ).filter("position BETWEEN low AND high")
    extra_columns = {"byte_offset": "byte_offset"} if offsets else {}
    return unpack_columns(
        sharded, shard="shard", slot="position - opening", **extra_columns
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new path; within a shard, file name order matches slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
