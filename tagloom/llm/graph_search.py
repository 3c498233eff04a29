"""Batched greedy beam search over a neighbour graph.

Queries are replicated to every graph segment, and each task searches one segment for a block of
queries. Each query keeps a beam of the nearest nodes visited there. Each hop expands the adjacency
lists of nodes that just entered the beam, until the beam converges. Only the top candidates of each
beam are shuffled and merged, so shuffle size does not grow with hop count or beam width.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from tagloom.llm.batches import (
    Rows,
    ddl_to_arrow_schema,
    column_to_matrix,
    rows_to_table,
    batch_to_rows,
)
from tagloom.llm.hashing import sorted_distinct
from tagloom.llm.neighbour_graph import (
    NeighbourGraph,
    choose_block_count,
    group_by_block,
    squared_distances,
    select_valid_vectors,
)
from tagloom.operators.ranking import top_n_per_group
from tagloom.workspace import materialize, materialize_with_metrics

NEIGHBOURS = 5
BEAM_WIDTH = 192

_NUM_ENTRY_POINTS = 64
# Oversampling factor for exact reranking, needed because beam distances are single precision.
_CANDIDATE_FACTOR = 4
# Approximate number of queries per batch, which bounds both task size and shuffle file size.
_WAVE_QUERIES = 1 << 15
_CANDIDATES_SCHEMA = "query_id long, nodes array<long>, distances array<float>"


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    neighbours: int = NEIGHBOURS,
    beam_width: int = BEAM_WIDTH,
) -> DataFrame:
    """Find approximate nearest neighbours for each of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact cosine ``score``; ties go
    to the smaller id. The row with the query's own id is an entry point but never a result. A wider
    beam improves recall, and one that can hold the whole graph makes the search exact;
    ``recall.search_with_target_recall`` tunes the width. Queries that ``select_valid_vectors``
    drops, or whose dimension differs from the graph's, produce no rows.
    """
    valid_queries, metrics = materialize_with_metrics(
        select_valid_vectors(queries)
        .filter(f"size(vector) = {graph.dimensions} AND {graph.size} > 0")
        .toDF("query_id", "query", "query_norm"),
        queries=count("*"),
    )
    width = max(beam_width, neighbours + 1)
    n_candidates = (
        width if width >= graph.size else _CANDIDATE_FACTOR * (neighbours + 1)
    )
    seeded_queries = _with_entry_points(graph, valid_queries)
    n_batches = metrics["queries"] // _WAVE_QUERIES + 1
    candidate_batches = [
        _find_candidates(
            graph,
            seeded_queries.filter(f"pmod(hash(query_id), {n_batches}) = {batch}"),
            width,
            n_candidates,
        )
        for batch in range(n_batches)
    ]
    return _rerank_candidates(
        graph, valid_queries, reduce(DataFrame.union, candidate_batches), neighbours
    )


def _with_entry_points(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Normalize each query and add its ``own_node``, if any, and its segment entry points."""
    query_nodes = graph.rows.selectExpr("vec_id AS query_id", "node")
    entry_expr = f"draw -> int(pmod(xxhash64(query_id, draw), {max(graph.size // graph.segments, 1)}))"
    return queries.join(query_nodes, "query_id", "left").selectExpr(
        "query_id",
        "transform(query, x -> float(x / query_norm)) AS direction",
        "node AS own_node",
        f"transform(sequence(1, {_NUM_ENTRY_POINTS}), {entry_expr}) AS entries",
    )


def _find_candidates(
    graph: NeighbourGraph, queries: DataFrame, width: int, n_candidates: int
) -> DataFrame:
    """Return ``query_id`` and ``node`` for each query's ``n_candidates`` nearest across segments."""
    n_segments = graph.segments
    arrow_schema = ddl_to_arrow_schema(_CANDIDATES_SCHEMA)
    n_blocks = choose_block_count(queries, n_segments)
    query_blocks = group_by_block(
        queries, n_segments, n_blocks, None, "xxhash64(query_id)"
    )
    segment_results = query_blocks.cogroup(
        group_by_block(graph.nodes, n_segments, n_blocks, "node", None)
    ).applyInArrow(
        lambda block, segment: rows_to_table(
            _search_segment(block, segment, n_segments, width, n_candidates),
            arrow_schema,
        ),
        _CANDIDATES_SCHEMA,
    )
    candidates = segment_results.selectExpr(
        "query_id", "inline(arrays_zip(nodes, distances)) AS (node, distance)"
    )
    nearest = top_n_per_group(
        candidates, ["query_id"], ["distance", "node"], n_candidates
    )
    return materialize(nearest.select("query_id", "node"))


def _search_segment(
    queries: pa.Table, segment: pa.Table, n_segments: int, width: int, n_candidates: int
) -> Rows:
    segment = segment.sort_by("node")
    nodes = segment["node"].to_numpy()
    unit_vectors = column_to_matrix(segment["unit"])
    adjacency = segment["circle"].combine_chunks()
    positions = (adjacency.values.to_numpy() // n_segments).astype(np.int32)
    adjacency = pa.ListArray.from_arrays(adjacency.offsets, positions)
    for _, query_id, query_vector, own_node, entry_points in batch_to_rows(queries):
        if width >= len(nodes):
            # Start from every node, since traversal cannot reach nodes with no incoming edges.
            entry_points = np.arange(len(nodes))
        elif own_node is not None and own_node % n_segments == nodes[0]:
            entry_points = np.append(entry_points, own_node // n_segments)
        beam, distances = _beam_search(
            unit_vectors, adjacency, query_vector, sorted_distinct(entry_points), width
        )
        yield query_id, nodes[beam[:n_candidates]], distances[:n_candidates].copy()


def _beam_search(
    unit_vectors: np.ndarray,
    adjacency: pa.ListArray,
    query_vector: np.ndarray,
    frontier: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and distances in one query's final beam, nearest first."""
    beam = frontier[:0]
    distances = np.empty(0, np.float32)
    unvisited = np.ones(len(unit_vectors), bool)
    while len(frontier):
        unvisited[frontier] = False
        candidates = np.concatenate([beam, frontier])
        distances = np.append(
            distances, squared_distances(unit_vectors.take(frontier, 0), query_vector)
        )
        kth = min(width, len(candidates)) - 1
        within_cutoff = np.flatnonzero(distances <= np.partition(distances, kth)[kth])
        best = within_cutoff[
            np.lexsort((candidates[within_cutoff], distances[within_cutoff]))[:width]
        ]
        neighbours = (
            adjacency.take(candidates[best[best >= len(beam)]]).flatten().to_numpy()
        )
        beam = candidates[best]
        distances = distances[best]
        frontier = sorted_distinct(neighbours[unvisited.take(neighbours)])
    return beam, distances


def _rerank_candidates(
    graph: NeighbourGraph, queries: DataFrame, candidates: DataFrame, neighbours: int
) -> DataFrame:
    # Among duplicate vectors only the smallest ids can rank. Keep one extra in case it is the query.
    node_vectors = top_n_per_group(
        graph.rows, ["node"], ["vec_id"], neighbours + 1
    ).drop("place")
    dot_product = "aggregate(zip_with(query, vector, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    scored = (
        candidates.join(node_vectors, "node")
        .filter("vec_id <> query_id")
        .join(queries, "query_id")
        .selectExpr(
            "query_id", "vec_id", f"{dot_product} / (query_norm * norm) AS score"
        )
    )
    ranked = top_n_per_group(
        scored, ["query_id"], [desc("score"), "vec_id"], neighbours
    )
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")
