"""Tests for recall measurement against exact cosine search, and recall-based beam width tuning."""

from functools import partial

import numpy as np
import pytest

from tagloom.llm import recall
from tagloom.llm.graph_search import search_graph
from tagloom.llm.neighbour_graph import build_graph
from tagloom.llm.queries import nearest_neighbours
from tagloom.llm.recall import measure_recall, search_with_target_recall

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def scattered(spark, count: int, dimensions: int):
    """Return a DataFrame of random embeddings and the five exact nearest neighbours of each."""
    vectors = np.random.default_rng(3).normal(size=(count, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_neighbours = np.argsort(
        9 * np.eye(count) - unit_vectors @ unit_vectors.T, axis=1
    )[:, :5]
    return (
        spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA),
        exact_neighbours,
    )


def test_measures_low_recall_across_many_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(recall, "_BLOCK_QUERIES", 8)
    monkeypatch.setattr(recall, "_TILE_ROWS", 50)
    vectors = np.random.default_rng(2).normal(size=(300, 8))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_neighbours = np.argsort(
        9 * np.eye(300) - unit_vectors @ unit_vectors.T, axis=1
    )[:, :5]
    df = spark.createDataFrame(
        [*enumerate(vectors.tolist()), (500, None)], EMBEDDING_SCHEMA
    )
    graph = build_graph(df, degree=2, max_passes=0)
    queries = df.filter("vec_id % 10 = 0")
    result_df = search_graph(graph, queries, beam_width=6)
    expected = np.mean(
        [row.vec_id in exact_neighbours[row.query_id] for row in result_df.collect()]
    )
    assert 0 < expected < 0.9
    assert measure_recall(graph, queries, result_df) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("copies", "expected"), [(0, 1), (1, 1), (3, 1 / 6), (9, 1 / 45)]
)
def test_recall_with_ties_missing_results_and_small_inputs(spark, copies, expected):
    df = spark.range(copies).selectExpr("id AS vec_id", "array(3D, 4D) AS embedding")
    result_df = spark.sql("SELECT 0L AS query_id, 1D AS score")
    assert measure_recall(build_graph(df), df, result_df) == pytest.approx(expected)


def test_job_increases_beam_width_when_recall_is_low(spark, tmp_path, monkeypatch):
    # Random graph edges make a small dataset as hard to search as a large one.
    build_random_graph = partial(build_graph, degree=2, max_passes=0)
    monkeypatch.setattr("tagloom.llm.queries.build_graph", build_random_graph)
    df, exact_neighbours = scattered(spark, 1500, 64)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    results = nearest_neighbours(spark, str(tmp_path)).collect()
    assert len(results) == 30 * 5
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in results])
        >= 0.95
    )


def test_exhaustive_beam_width_also_applies_to_unsampled_queries(spark):
    df, exact_neighbours = scattered(spark, 150, 8)
    graph = build_graph(df, degree=1, max_passes=0)
    result = search_with_target_recall(
        graph, df, target_recall=1, sample_queries=20, first_width=80
    )
    assert (result.beam_width, result.recall) == (160, 1)
    assert [
        row.vec_id for row in sorted(result.found.collect())
    ] == exact_neighbours.ravel().tolist()
