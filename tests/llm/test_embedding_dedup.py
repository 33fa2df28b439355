"""Test the vector range join against a brute-force pairwise comparison."""

import itertools
from collections import Counter

import numpy as np
import pytest

from rosterpost.llm.embedding_dedup import link_embeddings, replicate_to_tiles
from tests.llm.corpus import (
    connected_components,
    min_non_null,
    table,
    with_conflicting_columns,
)
from tests.support import bag, settings

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
    [1.0, float("-inf")],
]


def make_clustered_embeddings(
    n_clusters: int, cluster_size: int, dimension: int, noise_std: float
) -> list[list[float]]:
    rng = np.random.default_rng(dimension)
    centres = np.repeat(rng.normal(size=(n_clusters, dimension)), cluster_size, axis=0)
    return (
        (centres + noise_std * rng.normal(size=centres.shape))
        * rng.uniform(0.1, 9, (len(centres), 1))
    ).tolist()


@pytest.mark.parametrize(
    ("threshold", "tile_rows"), [(0.9, 8192), (0.9, 12), (0.995, 30)]
)
def test_link_counts_and_components_match_brute_force(spark, threshold, tile_rows):
    valid_vectors = [
        *make_clustered_embeddings(10, 20, 8, 0.3),
        *make_clustered_embeddings(1, 80, 8, 0.05),
        *make_clustered_embeddings(60, 1, 3, 0),
        *make_clustered_embeddings(3, 10, 20, 0.3),
    ]
    rows = [
        *enumerate(valid_vectors),
        (0, valid_vectors[0]),
        (1, valid_vectors[99]),
        (None, valid_vectors[5]),
        (None, [1.0]),
    ]
    unit_vectors = [np.array(vector) / np.linalg.norm(vector) for _, vector in rows]
    pairs = itertools.combinations(enumerate(unit_vectors), 2)
    links = [
        (i, j) for (i, a), (j, b) in pairs if len(a) == len(b) and a @ b >= threshold
    ]
    rows += enumerate(INVALID_EMBEDDINGS * 2, start=1000)

    n_links = Counter(itertools.chain(*links))
    components = connected_components(range(len(rows)), links)
    component_ids = [
        min_non_null(rows[j][0] for j in components[i]) for i in range(len(rows))
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = bag(
            link_embeddings(
                with_conflicting_columns(table(spark, rows, SCHEMA), "kept"),
                threshold,
                tile_rows,
            )
        )
    assert actual == bag(
        (row[0], n_links[i], component_ids[i], row[0] == component_ids[i])
        for i, row in enumerate(rows)
    )


def test_cosine_threshold_is_inclusive_at_any_magnitude(spark):
    vectors = [
        [1.0, 0.0],
        [3.0, 4.0],
        [3 * 2.0**900, -4 * 2.0**900],
        [-(2.0**-900), 0.0],
        [-3.0, 4.000001],
    ]
    actual = link_embeddings(table(spark, enumerate(vectors), SCHEMA), threshold=0.6)
    assert bag(actual.drop("kept")) == bag(
        [(0, 2, 0), (1, 1, 0), (2, 1, 0), (3, 0, 3), (4, 0, 4)]
    )


def test_replicates_only_to_nearby_cells_and_splits_oversized_cells(spark):
    def collect_replicas(vectors: list) -> list:
        df = table(
            spark,
            ((key, 1, v) for key, v in enumerate(vectors)),
            "key bigint, copies bigint, vector array<double>",
        )
        return replicate_to_tiles(df, 0.9, tile_rows=100).collect()

    assert len(collect_replicas(make_clustered_embeddings(16, 50, 32, 0.05))) == 800
    assert (
        max(
            Counter(
                row.tile
                for row in collect_replicas(make_clustered_embeddings(1, 800, 32, 0))
                if not row.visits
            ).values()
        )
        <= 100
    )
