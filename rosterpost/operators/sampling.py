"""Exact-size sampling that depends only on the seed and the data, not on partitioning.

Each row gets a sort key by hashing the seed with its ID columns, and the rows with the smallest keys are sampled.
"""

import heapq
import random
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rosterpost.functions.sql import Constant, is_in, literals, quote, struct
from rosterpost.operators.grouping import aggregate


def _sample_hash(id_columns: Sequence[str], seed: int) -> str:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = (f"isnull({quote(column)}), {quote(column)}" for column in id_columns)
    return f"xxhash64({int(seed)}L, {', '.join(hash_inputs)})"


def sample_exact(
    df: DataFrame, n: int, id_columns: Sequence[str], seed: int
) -> DataFrame:
    """Sample ``n`` rows, or all rows if there are fewer. ``id_columns`` should uniquely identify a row."""
    return df.orderBy(
        F.expr(_sample_hash(id_columns, seed)), F.expr(struct(id_columns))
    ).limit(n)


def sample_per_group(
    df: DataFrame, group_column: str, n: int, id_columns: Sequence[str], seed: int
) -> DataFrame:
    """Sample up to ``n`` rows per group, with their 1-based rank in ``draw``.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    order_by = f"{_sample_hash(id_columns, seed)}, {struct(id_columns)}"
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {quote(group_column)} ORDER BY {order_by}) AS draw",
    )
    return ranked.filter(f"draw <= {int(n)}")


def _ascending_exponential_keys(
    group_index: int, group: Row, rng: random.Random
) -> Iterator[tuple[float, int]]:
    """Yield the exponential sort keys of a group's pairs in ascending order, each with the group index.

    The gap between consecutive keys is exponential, with a rate equal to the number of remaining pairs.
    """
    sort_key = group.lowest_lot
    for n_remaining in range(group.n_left * group.n_right - 1, -1, -1):
        yield sort_key, group_index
        sort_key += rng.expovariate(max(n_remaining, 1))


def _sample_pair_indices(
    groups: Sequence[Row], n: int, seed: int
) -> Iterator[tuple[Constant, int, int]]:
    """Yield the join key, left rank and right rank of the ``n`` pairs with the smallest sort keys.

    Each side's rows are sampled in random order, so ranks can be assigned in order of first selection.
    """
    rng = random.Random(seed)
    sort_keys = heapq.merge(
        *(
            _ascending_exponential_keys(index, group, rng)
            for index, group in enumerate(groups)
        )
    )
    for index, n_sampled in Counter(index for _, index in islice(sort_keys, n)).items():
        group, left_ranks, right_ranks = groups[index], {}, {}
        for pair_index in rng.sample(range(group.n_left * group.n_right), n_sampled):
            i, j = divmod(pair_index, group.n_right)
            yield group.key, left_ranks.setdefault(
                i, len(left_ranks) + 1
            ), right_ranks.setdefault(j, len(right_ranks) + 1)


def sample_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    n: int,
    id_columns: tuple[Sequence[str], Sequence[str]],
    seed: int,
) -> DataFrame:
    """Sample ``n`` rows uniformly from a left join without computing the whole join.

    A join key's minimum sort key can be sampled directly from its pair count, and only the ``n`` join
    keys with the smallest minimums can contribute to the sample. ``id_columns`` holds the columns that
    uniquely identify a row on each side.
    """
    quoted_key = quote(key)
    right = right.filter(f"{quoted_key} IS NOT NULL")
    all_keys = left.selectExpr(f"{quoted_key} AS key", "true AS is_left").union(
        right.selectExpr(quoted_key, "false")
    )
    key_counts = aggregate(
        all_keys,
        ["key"],
        n_left="count_if(is_left)",
        n_right="greatest(count_if(NOT is_left), 1)",
    )
    uniform = (
        f"(shiftrightunsigned({_sample_hash(['key'], seed)}, 11) + 1) / pow(2, 53)"
    )
    weighted_keys = key_counts.filter("n_left > 0").selectExpr(
        "*", f"-ln({uniform}) / n_left / n_right AS lowest_lot"
    )
    sampled_pairs = list(
        _sample_pair_indices(
            weighted_keys.orderBy("lowest_lot", "key").take(n), n, seed
        )
    )
    if not sampled_pairs:
        return left.join(right, key, "left").limit(0)

    keys = {value for value, _, _ in sampled_pairs}
    key_filter = f"{is_in(quoted_key, sorted(keys - {None}))} OR ({quoted_key} IS NULL AND {None in keys})"
    left_sample, right_sample = (
        sample_per_group(side.filter(key_filter), key, n, side_id_columns, seed)
        for side, side_id_columns in zip((left, right), id_columns)
    )
    values_sql = ", ".join(f"({literals(pair)})" for pair in sampled_pairs)
    pairs_df = left.sparkSession.sql(
        f"VALUES {values_sql} AS winners(_key, _left, _right)"
    )
    with_left = pairs_df.join(
        left_sample, F.expr(f"_key <=> {quoted_key} AND _left = draw")
    ).selectExpr(*map(quote, left.columns), "_right AS draw")
    return with_left.join(right_sample, [key, "draw"], "left").drop("draw")
