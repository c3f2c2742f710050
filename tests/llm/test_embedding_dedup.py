"""Test quantised dot products against brute-force pairwise cosine similarity in double precision."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from karvan.llm import quantised, queries
from karvan.llm.embedding_dedup import find_near_duplicate_vectors
from karvan.sources.inputs import ParquetFolder
from tests.comparing import assert_rows
from tests.llm import plain

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def clusters(dimensions: int, count: int = 400) -> np.ndarray:
    """Generate clustered vectors of varying magnitude, with many cosine similarities close to 0.95."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(8, dimensions))[rng.integers(8, size=count)]
    return (centres + rng.normal(size=(count, dimensions)) * 0.24) * rng.lognormal(
        0, 3, (count, 1)
    )


def pairwise_cosine_similarity(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))


def expected_rows(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = pairwise_cosine_similarity(vectors) >= 0.95
    components = plain.components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (n, degree, components[n], components[n] == n)
        for n, degree in zip(ids, adjacency.sum(axis=1).tolist())
    ]


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_candidate_pairs_have_no_false_negatives_and_few_false_positives(
    monkeypatch, width
):
    monkeypatch.setattr(quantised, "TILE_ROWS", 90)
    vectors = clusters(width)
    codes = quantised.quantise(vectors)
    cosines = np.triu(pairwise_cosine_similarity(vectors))
    pairs = [
        pair
        for tile in quantised.iter_candidate_pairs(codes, codes, 0.95)
        for pair in zip(*tile)
    ]
    assert codes.codes.dtype == np.int8
    assert len(pairs) == len(set(pairs)) > 0
    assert (
        set(map(tuple, np.argwhere(cosines >= 0.95)))
        <= set(pairs)
        <= set(map(tuple, np.argwhere(cosines > 0.9)))
    )


@pytest.mark.parametrize("block_vectors", [None, 60])
def test_match_counts_and_groups_equal_brute_force(frame, block_vectors):
    vectors = np.concatenate(
        [clusters(16), np.repeat(clusters(16)[:2], 100, axis=0)]
    ).astype(np.float32)
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    df = frame("vec_id long, embedding array<float>", zip(ids, vectors.tolist()))
    assert_rows(
        find_near_duplicate_vectors(df, 0.95, block_vectors),
        expected_rows(ids, vectors.astype(float)),
    )


def test_handles_edge_cases_and_empty_input(frame):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3e-310, 4e-310]),
        (23, [3.0, 4.0, 0.0]),
    ]
    df = frame(
        EMBEDDINGS_SCHEMA,
        [*enumerate(invalid), *valid, (24, [-3.0, -4.0]), (None, [3.0, 4.0])],
    )
    df = df.withColumns(
        {name: F.lit("theirs") for name in ("vector", "digest", "kept", "block")}
    )
    expected = [(n, 0, n, True) for n in (*range(12), 23, 24)] + [
        (None, 0, None, False)
    ]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert_rows(find_near_duplicate_vectors(df, block_vectors=2), expected)
    assert find_near_duplicate_vectors(frame(EMBEDDINGS_SCHEMA)).count() == 0


def test_similarity_threshold_is_inclusive(frame):
    df = frame(
        EMBEDDINGS_SCHEMA, [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [3.0, -4.000001])]
    )
    assert_rows(
        find_near_duplicate_vectors(df, 0.6),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    ids, vectors = zip(
        *ParquetFolder(spark, data_dir)["embeddings"]
        .select("vec_id", "embedding")
        .collect()
    )
    assert_rows(
        queries.near_duplicate_embeddings(spark, data_dir),
        expected_rows(list(ids), np.array(vectors)),
    )
