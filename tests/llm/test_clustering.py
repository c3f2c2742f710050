"""Test bit-plane operations against integer arithmetic, and clustering against a reference k-means."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.llm import clustering, queries
from karvan.llm.bit_planes import BitPlanes
from karvan.llm.clustering import Centroids, summarize_clusters, cluster_vectors
from karvan.sources.inputs import ParquetFolder
from tests.comparing import assert_rows
from tests.llm import plain

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def assert_clusters_match_reference(vectors_df, rows, **settings):
    settings = {"rounds": 3, "scale": 64, "seed": 1} | settings
    centroids, assignments_df = cluster_vectors(vectors_df, **settings)
    expected_centroids, expected = plain.k_means(rows, **settings)
    assert centroids.points.tolist() == expected_centroids
    assert_rows(
        assignments_df,
        [(*row[:2], row[2] if row[2] < 2**63 else None) for row in expected],
    )
    return centroids, assignments_df


@pytest.mark.parametrize("dimensions", [1, 64, 130])
@pytest.mark.parametrize(
    ("bits", "other_bits"), [(0, 0), (1, 7), (27, 27), (28, 3), (31, 31), (90, 5)]
)
def test_bit_plane_arithmetic_is_exact(dimensions, bits, other_bits):
    def generate_vectors(count, bits):
        samples = [
            [rng.randrange(-(2**bits), 2**bits) for _ in range(dimensions)]
            for _ in range(count)
        ]
        return np.array(
            [*samples, [-(2**bits)] * dimensions, [2**bits - 1] * dimensions], object
        )

    rng = random.Random(bits)
    left = generate_vectors(6, bits)
    right = generate_vectors(3, other_bits)
    left_planes = BitPlanes.pack(left)
    right_planes = BitPlanes.pack(right)
    assert left_planes.words.shape == (bits + 1, 8, math.ceil(dimensions / 64))
    assert left_planes.dots(right_planes).tolist() == (left @ right.T).tolist()
    assert (
        left_planes.squared_distances(right_planes).tolist()
        == ((left[:, None] - right) ** 2).sum(axis=2).tolist()
    )
    assert (
        left_planes.total(np.arange(8) % 2 == 0)[:dimensions].tolist()
        == left[::2].sum(axis=0).tolist()
    )


def test_clusters_match_reference_regardless_of_partitioning(frame, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_VECTORS", 37)
    rng = np.random.default_rng(0)
    rows = list(
        enumerate([*rng.normal(0, 0.3, (400, 70)).tolist(), *[[0.25] * 70] * 200])
    )
    centroids, assignments_df = assert_clusters_match_reference(
        frame(VECTORS_SCHEMA, rows).repartition(5), rows, clusters=9, dimensions=70
    )
    assert_rows(centroids.assign(frame(VECTORS_SCHEMA, rows)), assignments_df.collect())


def test_ties_use_lowest_cluster_id_and_empty_clusters_keep_centroids(frame):
    rows = [(vec_id, [-0.01, 0.5]) for vec_id in range(5)]
    centroids, assignments_df = assert_clusters_match_reference(
        frame(VECTORS_SCHEMA, rows), rows, clusters=3, dimensions=2
    )
    summary_df = summarize_clusters(centroids, assignments_df)
    assert_rows(
        summary_df,
        [
            (cluster, 5 * (cluster == 0), 0, 0, plain.sha256("-1,32"))
            for cluster in range(3)
        ],
    )


@pytest.mark.parametrize("clusters", [1, 4])
def test_clustering_is_exact_for_large_values(frame, clusters):
    rows = [(vec_id, [vec_id / 7, -vec_id / 3]) for vec_id in range(30)] + [
        (30, [3e38, -1e25]),
        (31, [1e8, 1.0]),
    ]
    centroids, assignments_df = assert_clusters_match_reference(
        frame(VECTORS_SCHEMA, rows), rows, clusters=clusters, dimensions=2
    )
    assert (summarize_clusters(centroids, assignments_df).first().inertia is None) == (
        clusters == 1
    )


def test_resuming_from_saved_centroids_matches_uninterrupted_run(
    spark, frame, tmp_path
):
    rows = list(
        enumerate(
            [
                *np.random.default_rng(1).normal(0, 1, (200, 3)).tolist(),
                [1e30, 0.0, 0.0],
            ]
        )
    )
    initial, _ = cluster_vectors(frame(VECTORS_SCHEMA, rows), 5, 3, rounds=1, seed=1)
    initial.save(spark, f"{tmp_path}/first.json")
    refined, assignments_df = Centroids.load(spark, f"{tmp_path}/first.json").refine(
        frame(VECTORS_SCHEMA, rows), 3
    )
    expected_centroids, expected = plain.k_means(
        rows, clusters=5, dimensions=3, rounds=4, scale=64, seed=1
    )
    assert initial.points.tolist() != refined.points.tolist() == expected_centroids
    assert_rows(assignments_df, expected)

    cluster_vectors(frame(VECTORS_SCHEMA), 5, 3)[0].save(spark, f"{tmp_path}/none.json")
    assert (
        Centroids.load(spark, f"{tmp_path}/none.json")
        .refine(frame(VECTORS_SCHEMA, rows), 1)[1]
        .count()
        == 0
    )


def test_handles_edge_cases_and_empty_input(frame):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [None, 1.0],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [2.0, 2.0]),
        (7, [0.0, 0.0]),
        (7, [0.0, 0.0]),
        (-(2**63), [-1.0, 1e-30]),
    ]
    vectors_df = frame(VECTORS_SCHEMA, rows).withColumns(
        {name: F.lit("theirs") for name in ("cluster", "distance", "planes")}
    )
    centroids, assignments_df = assert_clusters_match_reference(
        vectors_df, rows, clusters=16, dimensions=2
    )
    assert len(centroids.points) == assignments_df.count() == 4

    centroids, assignments_df = cluster_vectors(frame(VECTORS_SCHEMA), 16, 2)
    assert (
        len(centroids.points),
        assignments_df.count(),
        summarize_clusters(centroids, assignments_df).count(),
    ) == (0, 0, 0)
    with pytest.raises(ConfigurationError):
        cluster_vectors(vectors_df, 0, 2)


def test_query_matches_reference_k_means(spark, data_dir):
    rows = (
        ParquetFolder(spark, data_dir)["embeddings"]
        .select("vec_id", "embedding")
        .collect()
    )
    centroids, assignments = plain.k_means(rows, **queries.CLUSTERING)
    inertias = [
        sum(distance for _, label, distance in assignments if label == cluster)
        for cluster in range(16)
    ]
    digests = [plain.sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert_rows(queries.embedding_clusters(spark, data_dir), expected)
