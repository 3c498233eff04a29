"""Build a nearest-neighbour graph using NN-descent (Dong, Charikar and Li, 2011).

Every node starts with a random *neighbourhood*, stored in the ``circle`` column. Each pass runs a
local join that compares the vectors within each neighbourhood, producing candidate edges between
neighbours of neighbours. A node keeps its nearest candidates, which together with its nearest
reverse neighbours form its next neighbourhood. This caps every neighbourhood at twice the degree,
even for hub nodes.

A large graph is partitioned into *segments* of bounded size, and neighbourhoods never cross
segments. Each pass therefore shuffles a vector to only a few tasks, regardless of dataset size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    sort_array,
    struct,
)

from tagloom.functions.columns import evaluate_once
from tagloom.llm.batches import column_to_matrix, rows_to_table, batch_to_rows
from tagloom.llm.hashing import find_run_starts, sorted_distinct
from tagloom.operators.lookup import Lookup
from tagloom.operators.ranking import rank_within_groups
from tagloom.workspace import (
    materialize,
    materialize_with_metrics,
    materialized,
    release,
)

DEGREE = 32
MAX_PASSES = 12
MIN_IMPROVEMENT = 0.03

# Maximum number of values in a segment's vectors and neighbourhoods, and in one task's candidate
# edges, respectively.
_SEGMENT_COMPONENTS = 1 << 23
_TASK_COMPONENTS = 1 << 24

# Each edge (``link``) is packed into one long that sorts by distance. The high bits hold the squared
# distance as a float, and the low bits hold the target node's position within the segment.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph of ``size`` nodes numbered from 0. Identical vectors share a node.

    ``nodes`` contains ``node``, its ``unit`` vector and its neighbourhood (``circle``). ``rows``
    contains ``node``, ``vec_id``, the original ``vector`` and its ``norm``. A node belongs to
    segment ``node % segments``, at position ``node // segments``.
    """

    nodes: DataFrame
    rows: DataFrame
    size: int
    dimensions: int
    degree: int
    segments: int


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``norm`` for each ``embedding`` that can be normalised.

    Drops rows with a null id and vectors that are null, empty, zero or contain null or non-finite
    components. Deduplicates by id, keeping the vector that sorts first.
    """
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "embedding::array<double> AS vector"
        )
        .withColumn("norm", evaluate_once(norm))
        .filter("vec_id IS NOT NULL AND norm > 0 AND norm < double('infinity')")
        .groupBy("vec_id")
        .agg(F.min(struct("vector", "norm")).alias("least"))
        .select("vec_id", "least.*")
    )


def build_graph(
    embeddings: DataFrame,
    degree: int = DEGREE,
    max_passes: int = MAX_PASSES,
    min_gain: float = MIN_IMPROVEMENT,
) -> NeighbourGraph:
    """Build a cosine nearest-neighbour graph from valid ``embeddings`` (``vec_id``, ``embedding``).

    Stops early when a pass reduces the mean edge distance by less than the fraction ``min_gain``.
    Vectors whose dimension differs from the most common one cannot be compared and are dropped.
    """
    vectors, metrics = materialize_with_metrics(
        select_valid_vectors(embeddings), rows=count("*")
    )
    dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions = (
        dimension_counts.orderBy(desc("count"), "length").first()[0]
        if metrics["rows"]
        else 1
    )
    rows, size = _assign_node_ids(vectors.filter(F.size("vector") == dimensions))
    release(vectors)
    unit_vectors = rows.filter("vec_id = first_id").selectExpr(
        "node", "transform(vector, x -> float(x / norm)) AS unit"
    )
    num_segments = max(1, -(-size * (dimensions + 2 * degree) // _SEGMENT_COMPONENTS))
    # Each neighbourhood member produces two candidate edges of two values each.
    num_blocks = choose_block_count(
        unit_vectors, num_segments, -(-size * 8 * degree // _TASK_COMPONENTS)
    )

    neighbourhoods = materialize(
        _init_random_neighbourhoods(unit_vectors, size, num_segments, degree)
    )
    prev_mean_distance = np.inf
    for _ in range(max_passes if size > 1 else 0):
        candidates = _generate_candidate_edges(
            neighbourhoods, unit_vectors, num_segments, num_blocks, degree
        )
        links = materialize(_select_nearest_edges(candidates, degree))
        release(neighbourhoods)
        neighbourhoods = materialize(_build_neighbourhoods(links, num_segments, degree))
        mean_distance = _mean_edge_distance(links)
        release(links)
        if mean_distance >= (1 - min_gain) * prev_mean_distance:
            break
        prev_mean_distance = mean_distance

    nodes = materialize(unit_vectors.join(neighbourhoods, "node"))
    release(neighbourhoods)
    return NeighbourGraph(
        nodes, rows.drop("first_id"), size, dimensions, degree, num_segments
    )


def choose_block_count(rows: DataFrame, num_segments: int, min_tasks: int = 1) -> int:
    """Return the number of blocks to split each segment's work into.

    A segment is replicated to each of its blocks, so use just enough blocks to occupy the cores,
    unless the work needs ``min_tasks`` tasks to fit in memory.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, cores // num_segments, -(-min_tasks // num_segments))


def group_by_block(
    rows: DataFrame,
    num_segments: int,
    num_blocks: int,
    segment_by: str | None,
    block_by: str | None,
) -> GroupedData:
    """Repartition and group ``rows`` into one task per (segment, block) pair.

    The SQL expressions ``segment_by`` and ``block_by``, modulo the respective counts, determine a
    row's segment and block. If either is ``None``, the row is replicated to all segments or blocks.
    """

    def assign_bucket(key_sql: str | None, num_buckets: int):
        all_buckets_sql = f"explode(sequence(0, {num_buckets - 1}))"
        return expr(f"pmod({key_sql}, {num_buckets})" if key_sql else all_buckets_sql)

    assigned_rows = (
        rows.withColumn("segment", assign_bucket(segment_by, num_segments))
        .withColumn("block", assign_bucket(block_by, num_blocks))
        .selectExpr(f"int(segment * {num_blocks} + block) AS task", *rows.columns)
    )
    return assigned_rows.repartitionById(num_segments * num_blocks, "task").groupBy(
        "task"
    )


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise squared Euclidean distances.

    Uses differences because dot products lose precision for nearly identical unit vectors.
    """
    diffs = vectors - others
    return np.einsum("ij,ij->i", diffs, diffs)


def _assign_node_ids(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Add ``node`` and its lowest ``vec_id`` as ``first_id``; return the rows and node count."""
    distinct_vectors = vectors.groupBy("vector").agg(
        expr("min(vec_id) first_id"), expr("count(*) n")
    )
    with materialized(
        distinct_vectors.selectExpr("first_id", "if(n > 1, vector, NULL) vector")
    ) as canonical_rows:
        duplicate_lookup = Lookup(
            canonical_rows.filter("vector IS NOT NULL"), ["vector"]
        )
        ranked_ids = rank_within_groups(
            canonical_rows.select("first_id"), [], ["first_id"]
        )
        node_lookup = Lookup(
            ranked_ids.selectExpr("first_id", "place - 1 AS node"), ["first_id"]
        )
    keyed_vectors = duplicate_lookup.join(vectors, "left", stored=True)
    keyed_vectors = keyed_vectors.withColumn("first_id", coalesce("first_id", "vec_id"))
    return (
        materialize(
            node_lookup.join(keyed_vectors, stored=duplicate_lookup.fits_broadcast)
        ),
        node_lookup.figures["rows"],
    )


def _init_random_neighbourhoods(
    nodes: DataFrame, size: int, num_segments: int, degree: int
) -> DataFrame:
    segment_size_sql = f"(({size - 1} - node % {num_segments}) div {num_segments} + 1)"
    offset_sql = f"1 + pmod(xxhash64(node, draw), greatest({segment_size_sql} - 1, 1))"
    neighbour_sql = f"(node div {num_segments} + {offset_sql}) % {segment_size_sql} * {num_segments} + node % {num_segments}"
    neighbourhood_sql = (
        f"array_distinct(transform(sequence(1, {2 * degree}), draw -> {neighbour_sql}))"
    )
    return nodes.selectExpr("node", f"{neighbourhood_sql} AS circle")


def _generate_candidate_edges(
    neighbourhoods: DataFrame,
    unit_vectors: DataFrame,
    num_segments: int,
    num_blocks: int,
    degree: int,
) -> DataFrame:
    """Return each ``node`` with its shortest candidate edges (``links``) from each block."""
    grouped_neighbourhoods = group_by_block(
        neighbourhoods, num_segments, num_blocks, "node", f"node div {num_segments}"
    )
    grouped_vectors = group_by_block(
        unit_vectors.toDF("member", "unit"), num_segments, num_blocks, "member", None
    )
    return grouped_neighbourhoods.cogroup(grouped_vectors).applyInArrow(
        lambda block, segment: _local_join(block, segment, num_segments, degree),
        "node long, links array<long>",
    )


def _local_join(
    neighbourhoods: pa.Table, segment: pa.Table, num_segments: int, degree: int
) -> pa.Table:
    """Run the NN-descent local join on one block, keeping up to ``degree`` edges per node.

    Each neighbourhood member gets a candidate edge to the nearest other member, and the centre node
    gets one to every member.
    """
    schema = pa.schema({"node": pa.int64(), "links": pa.list_(pa.int64())})
    if not len(neighbourhoods):
        return schema.empty_table()
    segment = segment.sort_by("member")
    nodes = segment["member"].to_numpy()
    unit_vectors = column_to_matrix(segment["unit"])
    capacity = len(neighbourhoods) * (4 * degree + 1)
    num_edges = 0
    sources = np.empty(capacity, np.min_scalar_type(len(nodes)))
    candidates = np.empty(capacity, np.int64)
    for node, neighbours in batch_to_rows(neighbourhoods.select(["node", "circle"])):
        members = np.append(node, neighbours) // num_segments
        vectors = unit_vectors[members]
        centred = vectors - vectors[0]
        dot_products = centred @ centred.T
        partial_distances = dot_products.diagonal() - 2 * dot_products
        np.fill_diagonal(partial_distances, np.inf)
        nearest = partial_distances.argmin(axis=1)
        for source, targets, distances in (
            (members, members[nearest], squared_distances(vectors, vectors[nearest])),
            (members[0], members[1:], squared_distances(vectors[1:], vectors[0])),
        ):
            span = slice(num_edges, num_edges := num_edges + len(targets))
            sources[span] = source
            candidates[span] = (
                distances.view(np.int32).astype(np.int64) << _POSITION_BITS | targets
            )
    order = sources[:num_edges].argsort(kind="stable")
    nearest_edges = (
        (
            nodes[sources[edge_indices[0]]],
            sorted_distinct(candidates[edge_indices])[:degree],
        )
        for edge_indices in np.split(order, find_run_starts(sources[order])[1:])
    )
    return rows_to_table(nearest_edges, schema)


def _select_nearest_edges(candidates: DataFrame, degree: int) -> DataFrame:
    """Merge candidates across blocks and keep each node's ``degree`` shortest distinct edges."""
    merged = sort_array(array_distinct(flatten(collect_list("links"))))
    return (
        candidates.repartition("node")
        .groupBy("node")
        .agg(F.slice(merged, 1, degree).alias("links"))
    )


def _build_neighbourhoods(
    links: DataFrame, num_segments: int, degree: int
) -> DataFrame:
    target_sql = f"(link & {_POSITION_MASK}) * {num_segments} + node % {num_segments}"
    reverse_edges = links.selectExpr("node", "explode(links) AS link").selectExpr(
        f"{target_sql} AS node",
        f"(link & ~{_POSITION_MASK}) + node div {num_segments} AS link",
    )
    # Each collected list is bounded by the segment size.
    nearest_edges = F.slice(sort_array(collect_list("link")), 1, degree)
    reverse_neighbours = reverse_edges.groupBy("node").agg(nearest_edges.alias("links"))
    members = expr(f"transform(flatten(collect_list(links)), link -> {target_sql})")
    edges_by_node = links.unionByName(reverse_neighbours).groupBy("node")
    return edges_by_node.agg(sort_array(array_distinct(members)).alias("circle"))


def _mean_edge_distance(links: DataFrame) -> float:
    def sum_distances(batches):
        for batch in batches:
            distance_bits = batch["links"].flatten().to_numpy() >> _POSITION_BITS
            total = (
                distance_bits.astype(np.int32).view(np.float32).sum(dtype=np.float64)
            )
            yield pa.record_batch({"total": [total], "links": [len(distance_bits)]})

    partial_sums = links.select("links").mapInArrow(
        sum_distances, "total double, links long"
    )
    return partial_sums.selectExpr("sum(total) / sum(links)").first()[0]
