"""Tests that disk usage scales with graph size, not with passes, hops or beam width."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from tagloom.llm import graph_search, neighbour_graph
from tagloom.llm.graph_search import search_graph
from tagloom.llm.neighbour_graph import build_graph
from tagloom.workspace import shared_folder
from tests.llm.test_recall import scattered
from tests.shuffles import measure_shuffle_bytes


def test_wider_beam_does_not_increase_shuffle_size(spark):
    vectors_df, _ = scattered(spark, 1000, 16)
    graph = build_graph(vectors_df, degree=8, max_passes=0)
    narrow_beam_bytes = measure_shuffle_bytes(
        spark, lambda: search_graph(graph, vectors_df, beam_width=24)
    )
    wide_beam_bytes = measure_shuffle_bytes(
        spark, lambda: search_graph(graph, vectors_df, beam_width=400)
    )
    assert 0 < wide_beam_bytes < 1.1 * narrow_beam_bytes


def test_cleans_up_checkpoints_of_completed_passes(spark):
    vectors_df, _ = scattered(spark, 1000, 16)
    checkpoint_dir = Path(urlparse(shared_folder(spark).uri).path)
    graphs, retained_bytes = [], []
    for passes in (0, 2):
        existing_files = set(checkpoint_dir.rglob("part-*"))
        graphs.append(build_graph(vectors_df, max_passes=passes))
        retained_bytes.append(
            sum(
                path.stat().st_size
                for path in set(checkpoint_dir.rglob("part-*")) - existing_files
            )
        )
    assert 0 < retained_bytes[1] < 1.1 * retained_bytes[0]
    assert [(graph.nodes.count(), graph.rows.count()) for graph in graphs] == [
        (1000, 1000)
    ] * 2


def test_every_query_searches_every_segment(spark, monkeypatch, without_broadcasts):
    monkeypatch.setattr(neighbour_graph, "_SEGMENT_COMPONENTS", 15_000)
    monkeypatch.setattr(graph_search, "_WAVE_QUERIES", 60)
    vectors_df, true_neighbours = scattered(spark, 1000, 16)
    graph = build_graph(vectors_df, degree=12)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    adjacency = dict(graph.nodes.select("node", "circle").collect())
    assert graph.segments == 3 and sorted(adjacency) == list(range(1000))
    assert all(
        neighbour % 3 == node % 3
        for node, neighbours in adjacency.items()
        for neighbour in neighbours
    )

    approx_results = search_graph(graph, queries_df, beam_width=24).collect()
    assert len(approx_results) == 100 * 5
    assert (
        np.mean([row.vec_id in true_neighbours[row.query_id] for row in approx_results])
        > 0.98
    )
    exact_results = sorted(search_graph(graph, queries_df, beam_width=334).collect())
    assert [row.vec_id for row in exact_results] == true_neighbours[
        ::10
    ].ravel().tolist()
