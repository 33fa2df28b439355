"""Near-duplicate vectors by an exact range join over pivot cells.

Identical vectors are joined as one. Every other vector lives in the cell of its nearest pivot and
visits only those other cells that the triangle inequality cannot rule out. A crowded cell is cut
into tiles of bounded size, each pair of tiles meets in just one of the two, and the tiles are joined
independently. The pivots come from a sample, which affects the cost and never the result.

How much is ruled out depends on the data: a lot for clustered vectors, and next to nothing for
vectors spread evenly over many dimensions, where an exact join has to compare nearly all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterpost.llm.arrays import lengths_to_offsets, from_list_array, to_list_array
from rosterpost.llm.frames import bounded_sample, settle, with_components
from rosterpost.llm.metric_join import (
    Tile,
    block_slices,
    choose_pivots,
    pairwise_distances,
    to_unit_vectors,
    reachable_cells,
    read_vectors,
)
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich

TILE_ROWS = 8192
MIN_PIVOTS = 16
MAX_PIVOTS = 2048
SAMPLE_PER_PIVOT = 8

# NaN counts as larger than infinity.
_IS_VALID_EMBEDDING = """size(array_compact(embedding)) = size(embedding)
    AND greatest(array_max(embedding), -array_min(embedding)) > 0
    AND greatest(array_max(embedding), -array_min(embedding)) < double('Infinity')"""
_EMBEDDING_KEY = f"CASE WHEN {_IS_VALID_EMBEDDING} THEN xxhash64(embedding) END"


def _sample_pivots(distinct: DataFrame, n_pivots: int) -> np.ndarray:
    sample = (
        bounded_sample(distinct, SAMPLE_PER_PIVOT * n_pivots)
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not len(sample):
        return np.ones((1, 1))
    usual_length = int(np.median(np.diff(from_list_array(sample)[1])))
    return choose_pivots(to_unit_vectors(sample, usual_length), n_pivots)


def _point_blocks(vectors: pa.Array, pivots: np.ndarray) -> Iterator[np.ndarray]:
    return (
        to_unit_vectors(vectors[rows], pivots.shape[1])
        for rows in block_slices(len(vectors), max(pivots.shape))
    )


def _compute_cell_stats(
    distinct: DataFrame, pivots: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """The number of vectors in each cell, and the distance of its farthest one from the pivot."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _point_blocks(batch["vector"], pivots.value):
                to_pivots = pairwise_distances(block, pivots.value)
                yield pa.record_batch(
                    {"cell": to_pivots.argmin(1), "distance": to_pivots.min(1)}
                )

    homes = distinct.select("vector").mapInArrow(
        nearest, "cell bigint, distance double"
    )
    sizes = np.zeros(len(pivots.value), np.int64)
    radii = np.zeros(len(pivots.value))
    for cell, size, radius in aggregate(
        homes, ["cell"], size="count(*)", radius="max(distance)"
    ).collect():
        sizes[cell], radii[cell] = size, radius
    return sizes, radii


def replicate_to_tiles(
    distinct: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Rows with a ``key``, ``copies`` and a ``vector``, once for their own ``tile`` and once per tile visited."""
    n_pivots = min(
        max(math.ceil(2 * distinct.count() / tile_rows), MIN_PIVOTS), MAX_PIVOTS
    )
    pivots = distinct.sparkSession.sparkContext.broadcast(
        _sample_pivots(distinct, n_pivots)
    )
    sizes, radii = _compute_cell_stats(distinct, pivots)
    tile_bounds = lengths_to_offsets(sizes // tile_rows + 1)

    def route_block(block: np.ndarray) -> pa.Array:
        home, reachable = reachable_cells(block, pivots.value, radii, threshold)
        reachable[np.arange(len(home)), home] = False
        others = lengths_to_offsets(reachable.sum(1))
        cells = np.insert(np.nonzero(reachable)[1], others[:-1], home)
        tiles = pa.StructArray.from_arrays(
            [tile_bounds[cells], tile_bounds[cells + 1]], ["low", "high"]
        )
        return to_list_array(tiles, others + np.arange(len(others)))

    def route(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [route_block(block) for block in _point_blocks(vectors, pivots.value)]
        )

    # The tiles of each cell within reach, the vector's own cell first.
    routed = distinct.withColumn(
        "cells",
        F.arrow_udf(route, "array<struct<low: bigint, high: bigint>>")("vector"),
    )
    own_tile = "cells[0].low + pmod(key, cells[0].high - cells[0].low)"
    by_cell = routed.selectExpr(
        *distinct.columns, f"{own_tile} AS home", "inline_outer(cells)"
    )
    by_tile = by_cell.selectExpr("*", "explode(sequence(low, high - 1)) AS tile")
    # Of two tiles, the higher hosts if their sum is odd and the lower if it is even, which evens the load.
    hosted = by_tile.filter("tile = home OR (tile > home) = ((tile + home) % 2 = 1)")
    return hosted.selectExpr(
        "size(vector) AS length", "tile", "tile <> home AS visits", *distinct.columns
    )


def _split_by_tile_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Sorted batches cut wherever the tile changes or its residents give way to its visitors."""
    for batch in batches:
        labels = np.column_stack(
            [np.asarray(batch[name]) for name in ("length", "tile", "visits")]
        )
        changes = np.flatnonzero(np.diff(labels, axis=0).any(1)) + 1
        for start, end in pairwise([0, *changes, len(batch)]):
            length, tile, visits = labels[start]
            yield (length, tile), bool(visits), batch[start:end]


def _join_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for _, stretches in groupby(_split_by_tile_and_role(batches), itemgetter(0)):
        tile = None
        for visits, same_role in groupby(stretches, itemgetter(1)):
            parts = map(itemgetter(2), same_role)
            if not visits:
                tile = Tile(read_vectors(pa.concat_batches(list(parts))), threshold)
            elif tile:
                for part in parts:
                    yield from tile.meet(read_vectors(part))
        if tile:
            yield tile.close()


def link_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Per row with a ``vec_id`` and an ``embedding``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows link if their cosine, in double precision, is at least ``threshold``. ``component_id`` is the
    lowest id that links lead to, and the row with that id is ``kept``.

    A vector that is null, empty or zero, or that holds a null or non-finite component, links with
    nothing, and vectors of different lengths never link. A repeated row comes back repeated and links
    with its twins. A row with a null id links as usual but is kept only if its group has no other id.
    Other columns are ignored, and no rows give no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    keyed = embeddings.selectExpr(
        "vec_id AS id", f"{_EMBEDDING_KEY} AS key", "embedding AS vector"
    )
    distinct = settle(
        aggregate(
            keyed.filter("key IS NOT NULL"),
            ["key"],
            copies="count(*)",
            vector="first(vector)",
        )
    )

    tiles = replicate_to_tiles(distinct, threshold, tile_rows).repartition(
        "length", "tile"
    )
    joined = tiles.sortWithinPartitions("length", "tile", "visits").mapInArrow(
        partial(_join_tiles, threshold=threshold),
        "key bigint, n_links bigint, partner bigint",
    )
    joined = settle(joined)

    twins = distinct.filter("copies > 1").selectExpr("key", "copies - 1 AS n_links")
    counts = aggregate(
        joined.select("key", "n_links").union(twins), ["key"], n_links="sum(n_links)"
    )
    grouped = with_components(
        settle(keyed.drop("vector")), joined.select("key", "partner")
    )
    return enrich(grouped, counts, ["key"]).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "id <=> component_id AS kept",
    )
