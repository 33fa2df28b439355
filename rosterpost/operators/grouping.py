"""Unpivoting, grouping and choosing one row per key.

Survivors are picked by an aggregate rather than a ranking window. Each task reduces its own rows
before the shuffle, so a key that holds a third of the table costs one row per task, and the same
code serves streams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rosterpost.functions.sql import quote, struct
from rosterpost.operators.rules import drop_null_keys


def aggregate_groups(groups: GroupedData, /, **measures: str) -> DataFrame:
    """One row per group, with each measure, a SQL aggregate expression, under its name."""
    return groups.agg(
        *(F.expr(f"{sql} AS {quote(name)}") for name, sql in measures.items())
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """:func:`measure` over the rows of each key."""
    return aggregate_groups(df.groupBy(*map(quote, keys)), **measures)


def unpivot_slots(
    df: DataFrame, ids: Sequence[str], slots: Sequence[str], value: str
) -> DataFrame:
    """One row per filled slot column: the ids, ``slot`` (its place in ``slots``) and the value."""
    if len(slots) == 1:
        # Without a generator in the way, the filter reaches the scan.
        filled = drop_null_keys(df, slots)
        return filled.selectExpr(
            *map(quote, ids), "0 AS slot", f"{quote(slots[0])} AS {quote(value)}"
        )
    pairs = (
        f"posexplode(array({', '.join(map(quote, slots))})) AS (slot, {quote(value)})"
    )
    return drop_null_keys(df.selectExpr(*map(quote, ids), pairs), [value])


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extreme: str,
    measures: dict[str, str],
) -> DataFrame:
    rest = [column for column in df.columns if column not in (*keys, *order)]
    survivors = aggregate(
        df, keys, _survivor=f"{extreme}({struct([*order, *rest])})", **measures
    )
    return survivors.selectExpr(*map(quote, keys), "_survivor.*", *map(quote, measures))


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: str
) -> DataFrame:
    """Each key's lowest row by the order columns, plus any measures over all of the key's rows."""
    return _deduplicate_by_key(df, keys, order, "min", measures)


def keep_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: str
) -> DataFrame:
    """Each key's highest row by the order columns, in which null loses to any value."""
    return _deduplicate_by_key(df, keys, order, "max", measures)


def rollup_flags(df: DataFrame, key: str, booleans: Sequence[str]) -> DataFrame:
    """One row per non-null key; each boolean is set if it is set in any of the key's rows."""
    any_set = {name: f"bool_or({quote(name)})" for name in booleans}
    return aggregate(drop_null_keys(df, [key]), [key], **any_set)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of the key."""
    return drop_null_keys(df.selectExpr(quote(key)), [key]).distinct()
