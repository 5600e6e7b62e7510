"""Tests for HNSW nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pendopo.llm import hnsw
from pendopo.llm.hnsw import NO_LINK, Graph
from pendopo.llm.neighbours import VectorIndex
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows


def make_embeddings_df(spark, rows: list[tuple]):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table))


def search(spark, rows: list[tuple], shard_rows: int) -> list:
    embeddings_df = make_embeddings_df(spark, rows)
    index = VectorIndex.build(embeddings_df, shard_rows)
    return index.search(
        embeddings_df.filter("vec_id % 20 = 0"), block_rows=100
    ).collect()


def brute_force_neighbours(vectors: np.ndarray) -> list[tuple]:
    neighbours = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:21]
            if vec_id != query_id
        ][:20]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, start=1)
        ]
    return neighbours


@pytest.mark.parametrize("shard_rows", [1000, 8192])
def test_recall_stays_high_with_varying_norms_and_dense_cluster(spark, shard_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[::3] = 2 * vectors[0] + rng.normal(0, 0.05, (2000, 48))

    rows = search(spark, list(enumerate(vectors)), shard_rows)

    actual = {(row.query_id, row.vec_id, row.score) for row in rows}
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbours(vectors)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_breaks_ties_between_identical_vectors_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::3] = 9
    actual = [
        row
        for row in search(spark, list(enumerate(vectors)), 300)
        if row.query_id % 3 == 0
    ]
    assert_same_rows(
        actual, [row for row in brute_force_neighbours(vectors) if row[0] % 3 == 0]
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [-1, 0]),
        (2, [1e200, 0]),
        (3, [0, 1]),
        (3, [0, 1]),
        (3, [-5, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [*valid_rows, (None, [1, 0]), (20, [1, 2, 3]), (21, [1, 1, 1]), (40, [7])]
    rows += [(100 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)]
    expected = [(0, 1, 2, 1e200), (0, 2, 3, 0.0), (0, 3, 1, -1.0), (20, 1, 21, 6.0)]
    assert_same_rows(search(spark, rows, shard_rows=3), expected)


def test_empty_input_produces_no_neighbours(spark):
    assert search(spark, [], shard_rows=10) == []


def test_large_norm_outlier_does_not_degrade_recall():
    vectors = np.random.default_rng(4).normal(size=(2000, 8))
    vectors[7] *= 1e60
    queries = vectors[100:200]
    neighbours = Graph.build(vectors, degree=48, candidates=64).search(
        vectors, queries, beam=32
    )
    assert (neighbours[:, 0] == (queries @ vectors.T).argmax(axis=1)).mean() >= 0.95


def test_graph_build_cost_scales_almost_linearly(monkeypatch):
    original_products = hnsw._products
    product_counts = []

    def count_products(vectors, nodes, queries):
        product_counts[-1] += nodes.size
        return original_products(vectors, nodes, queries)

    monkeypatch.setattr(hnsw, "_products", count_products)
    for size in (2048, 8192):
        product_counts.append(0)
        Graph.build(
            np.random.default_rng(5).normal(size=(size, 8)), degree=16, candidates=32
        )
    assert 0 < product_counts[1] < 5 * product_counts[0]


def test_layers_shrink_and_link_only_their_own_nodes():
    graph = Graph.build(
        np.random.default_rng(3).normal(size=(1024, 8)), degree=12, candidates=32
    )
    assert graph.layer_sizes.tolist() == [1024, 64, 4] and graph.links.shape == (
        1092 * 12,
    )
    for size, links in zip(
        graph.layer_sizes, np.split(graph.links.reshape(-1, 12), [1024, 1088])
    ):
        assert links.max() < size and (links != NO_LINK).any(axis=1).all()
        for node, row in enumerate(links):
            assert len({node, *row[row != NO_LINK]}) == 1 + (row != NO_LINK).sum()
