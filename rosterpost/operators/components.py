"""Connected components by repeated graph contraction.

Each task merges the nodes connected by its own bounded partition of the edges. The merged nodes
form a smaller graph, which is contracted recursively. Representatives are chosen by a hash that
changes with every level, so even a long chain shrinks by a constant factor and the number of levels
is logarithmic (Bögeholz et al., "In-database connected component analysis", 2020).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich
from rosterpost.workspace import materialize

EDGES_PER_TASK = 2_000_000


def _merge_within_tasks(edges: DataFrame, level: int) -> DataFrame:
    """Run union-find per partition, setting ``label`` to the lowest-``rank`` node of each local component."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(batches):
        batches = list(batches)
        if not batches:
            return
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([rank_a, rank_b])[first_indices]
        rank_order = np.argsort(ranks, kind="stable")
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        left, right = np.split(np.argsort(rank_order)[endpoints], 2)
        parent = np.arange(len(nodes))
        while (unmerged := parent[left] != parent[right]).any():
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
        yield pa.record_batch(
            [nodes, nodes[parent], ranks[parent]], names=["node", "label", "rank"]
        )

    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({level}, a) AS rank_a", f"xxhash64({level}, b) AS rank_b"
    )
    return ranked_edges.mapInArrow(union_find, "node bigint, label bigint, rank bigint")


def _label_components(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    """Return one row per node, with a ``label`` that uniquely identifies its component."""
    edges = materialize(edges)
    n_edges = edges.count()
    if n_edges <= edges_per_task:
        return _merge_within_tasks(edges.coalesce(1), level)

    # Range partitioning co-locates a node's edges, and often its neighbours', but still splits high-degree nodes.
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    partitioned = symmetric_edges.repartitionByRange(
        math.ceil(2 * n_edges / edges_per_task), "a", "b"
    )
    labels = materialize(
        aggregate(
            _merge_within_tasks(partitioned, level),
            ["node"],
            label="min_by(label, rank)",
        )
    )

    for endpoint in ("a", "b"):
        edges = enrich(
            edges, labels.toDF(endpoint, f"label_{endpoint}"), [endpoint], "inner"
        )
    contracted_edges = edges.filter("label_a <> label_b").selectExpr(
        "least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b"
    )
    contracted_labels = _label_components(
        contracted_edges.distinct(), edges_per_task, level + 1
    )
    resolved_labels = enrich(
        labels,
        contracted_labels.selectExpr("node AS label", "label AS final_label"),
        ["label"],
    )
    return resolved_labels.selectExpr("node", "coalesce(final_label, label) AS label")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component`` and the component's ``size``.

    ``edges`` must have two non-null bigint columns. A component's ID is its smallest node ID.
    """
    labels = materialize(
        _label_components(edges.toDF("a", "b"), edges_per_task, level=0).selectExpr(
            "node", "label"
        )
    )
    components = aggregate(labels, ["label"], component="min(node)", size="count(*)")
    return enrich(labels, components, ["label"], "inner").drop("label")
