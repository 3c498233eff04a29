"""Measure the recall of a graph search against exact neighbours to tune its beam width.

Exact neighbours are computed by brute force, one query block and row tile at a time. The cost is
O(queries * rows), so limit the sample to a few thousand queries on large tables.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    size,
    xxhash64,
)

from tagloom.llm.batches import column_to_matrix, rows_to_table
from tagloom.llm.graph_search import BEAM_WIDTH, NEIGHBOURS, search_graph
from tagloom.llm.neighbour_graph import NeighbourGraph, select_valid_vectors
from tagloom.operators.ranking import top_n_per_group
from tagloom.workspace import materialize, materialize_with_metrics

# At this sample size, a recall of 0.9 has a standard error of at most 0.015, so the target is more
# than three standard errors above it.
SAMPLE_QUERIES = 400
TARGET_RECALL = 0.95

_BLOCK_QUERIES = 1 << 10
_TILE_ROWS = 1 << 12
# Floating-point tolerance: equal cosines can differ depending on summation order.
_EPSILON = 1e-12
_COSINES_SCHEMA = "query_id long, cosines array<double>"


class SearchResult(NamedTuple):
    """The neighbours ``found`` for all queries, the ``beam_width`` used and the sample ``recall``."""

    found: DataFrame
    beam_width: int
    recall: float


def search_with_target_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    neighbours: int = NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    sample_queries: int = SAMPLE_QUERIES,
    first_width: int = BEAM_WIDTH,
) -> SearchResult:
    """Run ``search_graph`` for all ``queries`` with a beam width tuned to ``target_recall``.

    The sample consists of the ``sample_queries`` valid queries with the lowest id hashes. The beam
    width doubles until the sample reaches ``target_recall`` against all rows, or the width reaches
    the graph size, where the search is exact. Sampling only affects tuning: every query is searched.
    """
    if not 0 < target_recall <= 1 or sample_queries < 1:
        raise ValueError(
            "target_recall must be above 0 and at most 1, and sample_queries positive"
        )
    valid_queries = (
        select_valid_vectors(queries)
        .filter(size("vector") == graph.dimensions)
        .selectExpr("vec_id", "vector AS embedding")
    )
    sample, metrics = materialize_with_metrics(
        valid_queries.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_queries),
        rows=count("*"),
    )
    beam_width = max(first_width, neighbours + 1)
    while True:
        results = materialize(search_graph(graph, sample, neighbours, beam_width))
        recall = measure_recall(graph, sample, results, neighbours)
        if recall >= target_recall or beam_width >= graph.size:
            break
        beam_width *= 2
    if metrics["rows"] == sample_queries:
        remaining = valid_queries.join(
            broadcast(sample.select("vec_id")), "vec_id", "left_anti"
        )
        results = results.unionByName(
            search_graph(graph, remaining, neighbours, beam_width)
        )
    return SearchResult(results, beam_width, recall)


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    neighbours: int = NEIGHBOURS,
) -> float:
    """Return recall@k of the ``search_graph`` ``results`` for ``queries``, with k = ``neighbours``.

    A row tied with a query's k-th exact neighbour counts as a hit. Invalid queries are excluded.
    Recall is 1 if there are no exact neighbours.
    """
    cosines = _compute_top_cosines(graph, queries, neighbours)
    nearest = materialize(
        top_n_per_group(cosines, ["query_id"], [desc("cosine")], neighbours)
    )
    expected = nearest.groupBy("query_id").agg(
        expr("min(cosine) AS least"), expr("count(*) AS due")
    )
    return (
        expected.join(results.select("query_id", "score"), "query_id", "left")
        .groupBy("query_id", "due")
        .agg(count_if(col("score") >= col("least") - _EPSILON).alias("hits"))
        .agg(expr("nvl(sum(least(hits, due)) / sum(due), 1D)"))
        .first()[0]
    )


def _compute_top_cosines(
    graph: NeighbourGraph, queries: DataFrame, neighbours: int
) -> DataFrame:
    """Return ``query_id`` and ``cosine`` for each query's nearest neighbours in every tile."""
    valid_queries, metrics = materialize_with_metrics(
        select_valid_vectors(queries).filter(size("vector") == graph.dimensions),
        rows=count("*"),
    )
    n_blocks = metrics["rows"] // _BLOCK_QUERIES + 1
    n_tiles = graph.rows.count() // _TILE_ROWS + 1

    def group_vectors(vectors: DataFrame, block: str, tile: str):
        assigned = vectors.selectExpr(
            "vec_id", "vector", "norm", f"{block} block", f"{tile} tile"
        )
        return assigned.groupBy("block", "tile")

    query_groups = group_vectors(
        valid_queries,
        f"pmod(hash(vec_id), {n_blocks})",
        f"explode(sequence(0, {n_tiles - 1}))",
    )
    row_groups = group_vectors(
        graph.rows,
        f"explode(sequence(0, {n_blocks - 1}))",
        f"pmod(hash(vec_id), {n_tiles})",
    )
    scored = query_groups.cogroup(row_groups).applyInArrow(
        lambda block, tile: _score_tile(block, tile, neighbours), _COSINES_SCHEMA
    )
    return scored.selectExpr("query_id", "explode(cosines) AS cosine")


def _score_tile(queries: pa.Table, rows: pa.Table, neighbours: int) -> pa.Table:
    schema = pa.schema({"query_id": pa.int64(), "cosines": pa.list_(pa.float64())})
    if not (len(queries) and len(rows)):
        return schema.empty_table()
    query_ids = queries["vec_id"].to_numpy()
    cosines = _to_unit_vectors(queries) @ _to_unit_vectors(rows).T
    cosines[query_ids[:, None] == rows["vec_id"].to_numpy()] = -np.inf
    cosines.partition(max(len(rows) - neighbours, 0), axis=1)
    top_cosines = (scores[scores > -np.inf] for scores in cosines[:, -neighbours:])
    return rows_to_table(zip(query_ids, top_cosines, strict=True), schema)


def _to_unit_vectors(vectors: pa.Table) -> np.ndarray:
    return column_to_matrix(vectors["vector"]) / vectors["norm"].to_numpy()[:, None]
