"""Tests for exact Hamming-radius probing and the recall of approximate nearest-neighbour search."""

import math

import numpy as np
import pytest

from dewlake.llm import queries
from dewlake.llm.multi_index import (
    Cells,
    MultiIndex,
    Quantiser,
    hamming_distances,
    fit_pivots,
    pivot_distances,
)
from dewlake.llm.vector_search import (
    build_index,
    fit_hash_model,
    measure_recall,
    nearest_neighbours,
)
from tests.helpers import values
from tests.llm.corpus import read, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>"
    ).coalesce(3)


def recall_against_brute_force(results, vectors, query_ids):
    hits = 0
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            distances[[row.vec_id for row in rows]], abs=1e-12
        )
        hits += len({row.vec_id for row in rows} & set(expected_ids))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 13, 30, 64, 70])
def test_probing_retrieves_exactly_the_codes_within_the_radius(radius):
    rng = np.random.default_rng(0)
    bits = (rng.random((3000, 64)) < rng.random((3000, 1)) ** 2) ^ (
        rng.random(64) < 0.5
    )
    codes = np.packbits(bits, axis=1).view(np.uint16)
    index = MultiIndex(codes)
    for row in range(10):
        assert np.array_equal(
            index.within(codes[row], radius),
            np.flatnonzero((bits != bits[row]).sum(1) <= radius),
        )


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 80))[rng.integers(20, size=900)] + 0.3 * rng.normal(
        size=(900, 80)
    )
    baseline, trained = (
        Quantiser.learn(vectors, 64, 0, iterations) for iterations in (0, 30)
    )
    assert trained.rotation.T @ trained.rotation == pytest.approx(np.eye(64), abs=1e-9)
    margins = [
        np.abs((vectors - quantiser.centre) @ quantiser.rotation).mean()
        for quantiser in (baseline, trained)
    ]
    assert margins[1] > 1.1 * margins[0]


def test_recall_across_shards_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (5 + rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    query_df = embeddings_df.filter("vec_id % 5 = 0")
    model = fit_hash_model(embeddings_df, sample_rows=600)
    results = nearest_neighbours(
        embeddings_df, query_df, model, block_rows=200
    ).collect()
    recall = recall_against_brute_force(results, vectors, range(0, 1500, 5))
    assert model.radius < 64 and recall >= 0.95
    assert measure_recall(
        embeddings_df, query_df, model, block_rows=200
    ) == pytest.approx(recall)


@pytest.mark.parametrize("radius", [0, 5, 12, 30, 64])
def test_routing_visits_every_cell_with_a_code_within_the_radius(radius):
    rng = np.random.default_rng(0)
    bits = (rng.random((25, 64)) < 0.5)[rng.integers(25, size=2000)] ^ (
        rng.random((2000, 64)) < 0.08
    )
    codes = np.packbits(bits, axis=1).view(np.uint16)
    query_codes, codes = codes[:100], codes[100:]
    pivots = fit_pivots(codes[:300], 40)
    distances = pivot_distances(codes, pivots)
    cell_ids = distances.argmin(axis=1)
    cell_radii = np.zeros(len(pivots), int)
    np.maximum.at(cell_radii, cell_ids, distances.min(axis=1))
    cell_sizes = np.bincount(cell_ids, minlength=len(pivots))
    visited, is_home = Cells(pivots, cell_sizes, cell_radii).route(
        query_codes, radius, 100
    )
    assert all(
        cell_mask[cell_ids[hamming_distances(codes, code) <= radius]].all()
        for cell_mask, code in zip(visited, query_codes)
    )
    assert ((visited & is_home) @ cell_sizes >= 100).all()


def test_cells_visited_per_query_stay_bounded_as_clusters_are_added(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(48, 64)).repeat(100, axis=0) + 0.2 * rng.normal(
        size=(4800, 64)
    )
    vectors = vectors.astype(np.float32).astype(float)
    for size in (1200, 4800):
        embeddings_df = make_embeddings_df(spark, enumerate(vectors[:size].tolist()))
        query_df = embeddings_df.filter("vec_id % 20 = 0")
        index = build_index(
            embeddings_df, fit_hash_model(embeddings_df), block_rows=100
        )
        assert index.rows.count() == size and len(index.cells.pivots) == size // 100
        assert index.visits(query_df).count() <= 1.5 * query_df.count()
    assert (
        recall_against_brute_force(
            index.search(query_df).collect(), vectors, range(0, 4800, 20)
        )
        >= 0.95
    )


def test_outlier_query_returns_k_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(8, 64)).repeat(15, axis=0) + 0.01 * rng.normal(
        size=(120, 64)
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    outlier_df = make_embeddings_df(spark, [(-1, [1.0] * 64)])
    neighbours_df = nearest_neighbours(
        embeddings_df, outlier_df, fit_hash_model(embeddings_df), k=40, block_rows=10
    )
    assert sorted(row.rank for row in neighbours_df.collect()) == list(range(1, 41))


def test_search_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark, valid_vector_rows + list(enumerate(invalid_vectors, 10))
        )
    )
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)"),
        fit_hash_model(embeddings_df),
    )
    assert values(neighbours_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]
    empty_df = make_embeddings_df(spark, [])
    assert (
        nearest_neighbours(empty_df, empty_df, fit_hash_model(empty_df)).collect() == []
    )


def test_embedding_neighbours_query_meets_recall_target(spark, large_data):
    rows = sorted(read(large_data, "embeddings"), key=lambda row: row["vec_id"])
    neighbours_df = queries.embedding_neighbours(spark, large_data)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall_against_brute_force(
            neighbours_df.collect(), vectors, range(0, len(rows), 100)
        )
        >= 0.95
    )
