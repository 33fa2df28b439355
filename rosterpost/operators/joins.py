"""Joins that keep partitions balanced when the join keys are skewed."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterpost.functions.sql import Constant, is_in, literals, quote
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.rules import drop_null_keys
from rosterpost.workspace import materialize

ROWS_PER_LANE = 50_000
MAX_SALT_BUCKETS = 10_000
MAX_HOT_KEYS = 1_000
MAX_LISTED_KEYS = 1_000


def enrich(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join a lookup table with one row per key to a DataFrame that may have hot keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle, which an aggregate already partitioned by the keys does not. Adding a hash of
    the keys to the join condition forces a new shuffle on both sides, so hot keys get split.
    Null keys match each other only if ``null_safe`` is set.
    """
    aliases = {key: f"_twin_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    # Each IF coerces a key to the common type of both sides, and is then optimized away.
    left_keys = ", ".join(
        f"IF(true, {quote(key)}, {quote(alias)})" for key, alias in aliases.items()
    )
    right_keys = ", ".join(
        f"IF(true, {quote(alias)}, {quote(key)})" for key, alias in aliases.items()
    )
    conditions = [f"xxhash64({left_keys}) = xxhash64({right_keys})"]
    conditions += [
        f"{quote(key)} {equality_op} {quote(alias)}" for key, alias in aliases.items()
    ]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*aliases.values())


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Perform an inner or left join in which a key may have many rows on both sides.

    AQE considers only a join's input size, not its fan-out. Every key whose output exceeds ``rows_per_lane``
    is salted over a 2D grid: a left row is replicated across one grid row and a right row across one grid
    column, so each pair matches exactly once. Any number of keys may be hot. Both sides are read twice.
    """
    quoted_keys = list(map(quote, keys))
    tagged_keys = left.selectExpr(*quoted_keys, "true AS _is_left").union(
        right.selectExpr(*quoted_keys, "false")
    )
    key_counts = aggregate(
        drop_null_keys(tagged_keys, keys),
        keys,
        _n_left="count_if(_is_left)",
        _n_right="count_if(NOT _is_left)",
    )
    block_size = math.isqrt(rows_per_lane)
    salt_grids = key_counts.filter(
        f"double(_n_left) * _n_right > {rows_per_lane}"
    ).selectExpr(
        *quoted_keys,
        f"ceil(_n_left * least(_n_right, {block_size}) / {rows_per_lane}) AS _n_rows",
        f"ceil(_n_right * least(_n_left, {block_size}) / {rows_per_lane}) AS _n_columns",
    )
    salt_grids = materialize(salt_grids)
    if salt_grids.isEmpty():
        return left.join(right, list(keys), how)

    def add_salt(df: DataFrame, hashed_axis: str, replicated_axis: str) -> DataFrame:
        salted_df = enrich(df, salt_grids, keys).selectExpr(
            *map(quote, df.columns),
            f"coalesce(pmod(xxhash64({', '.join(map(quote, df.columns))}), _n{hashed_axis}s) + 1, 0) AS {hashed_axis}",
            f"explode(coalesce(sequence(1, _n{replicated_axis}s), array(0))) AS {replicated_axis}",
        )
        # An explicit partition count stops AQE from coalescing partitions with small input but large output.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return salted_df.repartition(n_partitions, *quoted_keys, "_row", "_column")

    salted_right = add_salt(
        right.selectExpr("*", "true AS _matched"), "_column", "_row"
    ).hint("merge")
    joined_df = add_salt(left, "_row", "_column").join(
        salted_right, [*keys, "_row", "_column"], how
    )
    # Drop unmatched replicas of hot-key rows, since their matches are in other salt buckets.
    return joined_df.filter("_matched OR _row = 0").drop("_row", "_column", "_matched")


def filter_by_keys(aggregated_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a DataFrame aggregated by ``key`` to the keys in ``keys_df`` using a semi join.

    If the keys are small enough to broadcast, Spark filters before aggregating. Otherwise it
    filters afterwards, without reshuffling the aggregate.
    """
    return aggregated_df.join(
        keys_df.selectExpr(quote(key)).distinct(), key, "left_semi"
    )


def key_filters(
    df: DataFrame, keys: Sequence[str], limit: int = MAX_LISTED_KEYS
) -> dict[str, str]:
    """Build a predicate per key that matches at least its non-null values in ``df``.

    For up to ``limit`` rows this is an IN list, which Spark can push down to the scan of a large
    table before joining it to ``df``. For more rows the predicate is always true.
    """
    rows = df.selectExpr(*map(quote, keys)).take(limit + 1)
    if len(rows) > limit:
        return dict.fromkeys(keys, "true")
    return {
        key: is_in(quote(key), sorted({row[key] for row in rows} - {None}))
        for key in keys
    }


class HotKey(NamedTuple):
    """A join key whose output is too large for one task, with its salting parameters."""

    value: Constant
    n_lanes: int
    left_is_larger: bool

    def mirrored(self) -> "HotKey":
        """Return this hot key with the join sides swapped."""
        return self._replace(left_is_larger=not self.left_is_larger)


def find_hot_keys(
    key_counts: DataFrame, rows_per_lane: int = ROWS_PER_LANE
) -> list[HotKey]:
    """Find a join's hot keys from three columns: key, left row count and right row count.

    Counts may be approximate, and keys beyond ``MAX_HOT_KEYS`` are joined without salting. Both
    affect only load balancing, never the result. A key beyond the limit is no larger than any
    returned key, so it accounts for less than 0.1% of the output.
    """
    output_rows = "greatest(n_left, 1D) * greatest(n_right, 1D)"
    estimates = key_counts.toDF("value", "n_left", "n_right").selectExpr(
        "value",
        f"IF(value IS NULL, greatest(n_left, n_right), {output_rows}) AS n_rows",
        "n_left >= n_right AS left_is_larger",
    )
    hot_key_rows = (
        estimates.filter(f"n_rows > {rows_per_lane}")
        .orderBy(F.desc("n_rows"))
        .take(MAX_HOT_KEYS)
    )
    return [
        HotKey(
            value,
            min(math.ceil(n_rows / rows_per_lane), MAX_SALT_BUCKETS),
            left_is_larger,
        )
        for value, n_rows, left_is_larger in hot_key_rows
    ]


class SaltedJoin:
    """Left joins on a single key that distribute each hot key across several salt buckets.

    AQE considers only a join's input size, and splits only the left side of a left join. Here a
    hot key's larger side is hashed across the salt buckets and its smaller side is replicated
    to each of them. Without hot keys these are regular joins.

    Call :meth:`spread` on the left rows, :meth:`attach` for any tables with one row per key, and
    then :meth:`finish`, which joins the optional ``many_df``, a table that may have many rows per key.
    The left rows are shuffled only once for all of these joins.
    """

    def __init__(
        self, key: str, hot_keys: Sequence[HotKey], many_df: DataFrame | None = None
    ):
        self._key = quote(key)
        self._many = many_df
        self._lanes = {hot_key.value: hot_key.n_lanes for hot_key in hot_keys}
        self._on = [key, "_lane"] if hot_keys else [key]
        self._left_is_copied = self._with_partners(
            [
                hot_key.value
                for hot_key in hot_keys
                if not hot_key.left_is_larger and hot_key.value is not None
            ]
        )

    def spread(self, left: DataFrame) -> DataFrame:
        """Salt the left rows and repartition them by join key and salt."""
        if not self._lanes:
            return left
        # An explicit partition count stops AQE from coalescing partitions with small input but large output.
        n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return self._into_lanes(left, copied=self._left_is_copied).repartition(
            n_partitions, *self._on
        )

    def attach(self, salted_left: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join a table with one row per key."""
        return self._join(salted_left, lookup_df, copied="true")

    def finish(self, salted_left: DataFrame) -> DataFrame:
        """Left-join ``many_df``, if provided, and drop the salt column."""
        if self._many is None:
            return salted_left.drop("_lane")
        right = self._many.selectExpr("*", "true AS _matched")
        joined_df = self._join(salted_left, right, copied=f"NOT {self._left_is_copied}")
        # Drop unmatched replicas of left rows, since their matches are in other salt buckets.
        return joined_df.filter(f"_matched OR NOT {self._left_is_copied}").drop(
            "_lane", "_matched"
        )

    def _with_partners(self, values: list[Constant]) -> str:
        """Build a predicate for the given keys that exist in ``many_df``; only their left rows may be replicated."""
        if self._many is None or not values:
            return "false"
        matched_keys = (
            self._many.filter(is_in(self._key, values)).selectExpr(self._key).distinct()
        )
        return f"coalesce({is_in(self._key, [row[0] for row in matched_keys.collect()])}, false)"

    def _join(self, salted_left: DataFrame, right: DataFrame, copied: str) -> DataFrame:
        if self._lanes:
            # Spark's size estimate ignores replicated rows, so force a sort-merge join to prevent a broadcast.
            right = self._into_lanes(right, copied).hint("merge")
        return salted_left.join(right, self._on, "left")

    def _into_lanes(self, df: DataFrame, copied: str) -> DataFrame:
        salt_counts = {
            value: n_salts
            for value, n_salts in self._lanes.items()
            if value is not None
        }
        n_salts = str(self._lanes.get(None, 1))
        if salt_counts:
            count_map = f"map_from_arrays(array({literals(salt_counts)}), array({literals(salt_counts.values())}))"
            n_salts = f"coalesce({count_map}[{self._key}], {n_salts})"
        salts = f"""CASE
            WHEN {self._key} IS NOT NULL AND NOT {is_in(self._key, salt_counts)} THEN array(0)
            WHEN {self._key} IS NOT NULL AND {copied} THEN sequence(0, {n_salts} - 1)
            ELSE array(pmod(hash({', '.join(map(quote, df.columns))}), {n_salts}))
        END"""
        return df.selectExpr("*", f"explode({salts}) AS _lane")
