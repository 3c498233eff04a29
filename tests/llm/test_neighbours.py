"""Tests for graph-based nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from tagloom.llm import neighbour_graph
from tagloom.llm.graph_search import search_graph
from tagloom.llm.neighbour_graph import build_graph


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(3)
    return df.selectExpr(
        "*", "'x' AS node", "'x' AS norm", "'x' AS vector"
    ).checkpoint()


def test_nn_descent_and_search_have_high_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "_TASK_COMPONENTS", 40_000)
    rng = np.random.default_rng(1)
    dense_cluster = rng.normal(size=16) + rng.normal(size=(1000, 16)) / 300
    vectors = (
        np.vstack([rng.normal(size=(2000, 16)), dense_cluster])
        .astype("f4")
        .astype("f8")
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    exact_neighbours = np.argsort(-similarities, axis=1)[:, :5]

    df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    graph = build_graph(df, degree=12)
    adjacency = dict(graph.nodes.select("node", "circle").collect())
    assert len(adjacency) == len(vectors) and max(map(len, adjacency.values())) <= 24
    assert (
        np.mean(
            [
                exact_neighbours[node, 0] in neighbours
                for node, neighbours in adjacency.items()
            ]
        )
        > 0.9
    )

    results = search_graph(graph, df.filter("vec_id % 50 = 0"), beam_width=32).collect()
    assert len(results) == 60 * 5
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in results])
        > 0.95
    )
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-12
        for row in results
    )


def test_handles_ties_duplicates_and_invalid_embeddings(spark):
    duplicates = [(n, [1.0, 0.0]) for n in range(100, 400)]
    rows = [
        (1, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (3, [-1.0, 1.0]),
        (None, [0.0, 1.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [0.0, 1.0, 0.0],
    ]
    df = create_embeddings_df(spark, [*duplicates, *rows, *enumerate(invalid, 10)])
    neighbours_by_query = {}
    for row in sorted(
        search_graph(build_graph(df), df.filter("vec_id <= 101")).collect()
    ):
        neighbours_by_query.setdefault(row.query_id, []).append(row.vec_id)
    assert neighbours_by_query == {
        1: [100, 101, 102, 103, 104],
        2: [3, 1, 100, 101, 102],
        3: [2, 1, 100, 101, 102],
        100: [1, 101, 102, 103, 104],
        101: [1, 100, 102, 103, 104],
    }


@pytest.mark.parametrize("count", [0, 1, 2])
def test_fewer_than_k_candidates(spark, count):
    df = create_embeddings_df(spark, [(n, [1.0, float(n)]) for n in range(count)])
    assert search_graph(build_graph(df), df).count() == count * (count - 1)
