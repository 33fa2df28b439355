"""Value recoding using manually maintained lookup tables."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterpost.functions.sql import literal, quote

MAX_BROADCAST_ENTRIES = 50_000
_REPEATS_REPORTED = 100


class RepeatedKeyError(ValueError):
    """Raised when a lookup has duplicate keys, which would duplicate rows in a join."""


class CodeMaps:
    """Named lookups stored in one table of ``map_name``, ``from_value`` and ``to_value``.

    The constructor checks key uniqueness and table size. The table is broadcast only if it has at
    most ``max_broadcast_entries`` rows; a larger one is validated and joined with a shuffle.
    """

    def __init__(
        self, table: DataFrame, max_broadcast_entries: int = MAX_BROADCAST_ENTRIES
    ):
        self.table = table
        keys_df = table.selectExpr("map_name", "from_value")
        key_rows = keys_df.take(max_broadcast_entries + 1)
        self._is_small = len(key_rows) <= max_broadcast_entries
        if self._is_small:
            duplicate_keys = [
                key for key, n_entries in Counter(key_rows).items() if n_entries > 1
            ]
        else:
            key_counts = keys_df.groupBy(*keys_df.columns).count()
            duplicate_keys = (
                key_counts.filter("count > 1").drop("count").take(_REPEATS_REPORTED)
            )
        if duplicate_keys:
            raise RepeatedKeyError(
                f"repeated lookup keys: {[tuple(key) for key in duplicate_keys]}"
            )

    def lookup(self, df: DataFrame, map_name: str, column: str, into: str) -> DataFrame:
        """Look up the column by exact match and write its code to ``into``, or null if there is no match."""
        codes = self.table.filter(f"map_name = {literal(map_name)}").selectExpr(
            "from_value AS _from", "to_value AS _to"
        )
        joined_df = df.join(
            self._sized(codes), F.expr(f"{quote(column)} = _from"), "left"
        )
        select_exprs = {name: quote(name) for name in df.columns} | {
            into: f"_to AS {quote(into)}"
        }
        return joined_df.selectExpr(*select_exprs.values())

    def recode(self, df: DataFrame, map_name: str, column: str) -> DataFrame:
        """Replace the column's values with their codes. Unmapped values become null rather than passing through."""
        return self.lookup(df, map_name, column, into=column)

    def unmapped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``map_name`` and ``from_value`` match no lookup entry."""
        return df.join(self._sized(self.table), ["map_name", "from_value"], "left_anti")

    def _sized(self, lookup_df: DataFrame) -> DataFrame:
        return F.broadcast(lookup_df) if self._is_small else lookup_df
