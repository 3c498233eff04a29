"""An exact Jaccard self-join of word shingle sets, reported as groups of near duplicates.

Candidates are sets that share a PartEnum signature, and every match is verified on the full sets.
A group of near duplicates has quadratically many edges, but only a few are needed to connect it,
so they are found in two steps:

1. Each set is compared with two *pivots*, chosen from the lowest-id sets of its signatures. This
   collects most of each group into a *cluster* (the ``clan`` column) at linear cost.
2. Each set's signatures are probed against the sets of larger clusters, which finds every edge
   that could still connect two clusters. Sets are compared block by block, so that a frequent
   signature produces neither a row per pair nor an oversized task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, expr, first, struct

from tagloom.llm.batches import (
    Rows,
    ddl_to_arrow_schema,
    flat_map,
    rows_to_table,
    batch_to_rows,
)
from tagloom.llm.corpus import KEY_COLUMNS, join_results
from tagloom.llm.partenum import PartEnum
from tagloom.llm.shingle_sets import build_shingle_sets
from tagloom.operators.components import connected_components
from tagloom.operators.lookup import Lookup
from tagloom.operators.ranking import rank_within_groups
from tagloom.workspace import materialize

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75

# Per-task shingle budgets for a block and for the tile of probe sets compared with it.
_BLOCK_SHINGLES = 1 << 18
_TILE_SHINGLES = 1 << 20
_SET_ID_BITS = 56


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Return ``KEY_COLUMNS``, ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first`` per row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Two documents are connected
    if the Jaccard similarity of their sets is at least ``min_percent``. ``component_id`` is the
    smallest id in the connected component, and ``is_first`` marks that document.

    A text shorter than ``shingle_words`` words is one shingle. Null and empty texts have none and
    are never grouped. Rows with the same id but different texts are separate documents. A null id
    sorts last, so it is the ``component_id`` only if the group has no other id.
    """
    scheme = PartEnum(min_percent)
    sets = build_shingle_sets(docs, shingle_words, min_percent)
    signatures = _compute_signatures(sets.linkable, scheme)
    clusters = _assign_pivot_clusters(sets.linkable, signatures, min_percent)
    cluster_edges = _find_cluster_edges(
        sets.linkable, signatures, clusters, min_percent
    )
    return _label_groups(sets.members, _assign_components(clusters, cluster_edges))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep one unchanged row for the first document in each ``find_similarity_groups`` group."""
    groups = find_similarity_groups(docs, shingle_words, min_percent).filter(
        "n_shingles > 0"
    )
    duplicate_keys = (
        groups.groupBy(*KEY_COLUMNS)
        .agg(count("*").alias("copies"), F.max("is_first").alias("is_first"))
        .filter("copies > 1 OR NOT is_first")
    )
    flagged = join_results(docs, duplicate_keys)
    deduplicated = (
        flagged.filter("found.is_first")
        .groupBy(*[f"found.{name}" for name in KEY_COLUMNS])
        .agg(first(struct("doc.*")).alias("doc"))
    )
    return (
        flagged.filter("found.copies IS NULL")
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )


def _compute_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Compute each set's ``shared`` signatures, the subset used as ``probes``, and its ``pivots``."""

    def generate_signatures(set_id: int, shingles: np.ndarray) -> Rows:
        bands = scheme.bands(len(shingles))
        yield set_id, np.concatenate(
            [scheme.signatures(shingles, band) for band in bands]
        )

    def select_probes_and_pivots(
        set_id: int, shareable: int, shingles: np.ndarray, *stats: np.ndarray
    ) -> Rows:
        slots, other_counts, min_set_ids = stats
        bands = scheme.bands(len(shingles))
        band_signatures = [scheme.signatures(shingles, band) for band in bands]
        signatures = np.concatenate(band_signatures)
        costs = np.zeros(len(signatures), np.int64)
        costs[slots] = other_counts
        band_costs = np.split(
            costs, np.cumsum([len(part) for part in band_signatures[:-1]], dtype=int)
        )
        covers = map(scheme.cheapest_cover, band_costs, bands, [shareable] * len(bands))
        is_probe = np.concatenate(list(covers))[slots]
        if is_probe.any():
            candidate_ids, counts = np.unique(min_set_ids, return_counts=True)
            pivots = np.array(
                [candidate_ids[counts.argmax()], min_set_ids[is_probe].min()]
            )
            yield set_id, signatures[slots], signatures[slots[is_probe]], pivots

    postings = materialize(
        flat_map(
            sets.select("set_id", "shingles"),
            generate_signatures,
            "set_id long, signatures array<long>",
        )
    ).selectExpr("set_id", "posexplode(signatures) AS (slot, signature)")
    shared_signatures = materialize(
        postings.groupBy("signature")
        .agg(expr("count(*) - 1 AS others"), F.min("set_id").alias("first_holder"))
        .filter("others > 0")
    )
    stat_columns = ["slot", "others", "first_holder"]
    sets_with_stats = (
        postings.join(shared_signatures.hint("shuffle_hash"), "signature")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(*[collect_list(name).alias(name) for name in stat_columns])
        .join(sets, "set_id")
        .select("set_id", "shareable", "shingles", *stat_columns)
    )
    schema = "set_id long, shared array<long>, probes array<long>, pivots array<long>"
    return materialize(flat_map(sets_with_stats, select_probes_and_pivots, schema))


def _assign_pivot_clusters(
    sets: DataFrame, signatures: DataFrame, min_percent: int
) -> DataFrame:
    """Assign each set a cluster (``clan``): its smallest matching pivot, or its own ``set_id``."""
    candidates = signatures.selectExpr(
        "set_id", "explode(array_distinct(pivots)) AS pivot"
    )
    pivots = sets.selectExpr(
        "set_id AS pivot", "size AS pivot_size", "shingles AS pivot_shingles"
    )
    overlap = "size(array_intersect(shingles, pivot_shingles))"
    matches = (
        candidates.filter("pivot < set_id")
        .join(pivots, "pivot")
        .join(sets, "set_id")
        .filter(
            f"{100 + min_percent}L * {overlap} >= {min_percent} * (size + pivot_size)"
        )
        .groupBy("set_id")
        .agg(F.min("pivot").alias("pivot"))
    )
    return materialize(
        sets.drop("shingles")
        .join(matches, "set_id", "left")
        .withColumn("clan", coalesce("pivot", "set_id"))
        .drop("pivot")
    )


def _find_cluster_edges(
    sets: DataFrame, signatures: DataFrame, clusters: DataFrame, min_percent: int
) -> DataFrame:
    """Return an edge ``a``, ``b`` for every two clusters connected by a matching pair of sets."""
    blocked_sets = _assign_blocks(signatures, clusters)
    candidates = materialize(_find_candidate_blocks(blocked_sets, min_percent))
    tile_counts = Lookup(
        candidates.groupBy("block").agg(
            expr(f"ceil(sum(size) / {_TILE_SHINGLES}) AS tiles")
        ),
        ["block"],
    )
    probe_side = tile_counts.join(candidates, stored=True).withColumn(
        "tile", expr("pmod(hash(set_id), tiles)")
    )
    build_side = tile_counts.join(
        blocked_sets.select("block", "set_id", "clan"), stored=True
    ).withColumn("tile", expr("explode(sequence(0, tiles - 1))"))
    arrow_schema = ddl_to_arrow_schema("a long, b long")

    def verify_tile(probe_table: pa.Table, build_table: pa.Table) -> pa.Table:
        pairs = (
            _verify_block_candidates(probe_table, build_table, min_percent)
            if len(probe_table)
            else ()
        )
        return rows_to_table(set(pairs), arrow_schema)

    columns = ["block", "tile", "clan", "shingles"]
    left, right = (
        side.join(sets.select("set_id", "shingles"), "set_id")
        .select(*columns)
        .toDF(*columns)
        for side in (probe_side, build_side)
    )
    cogrouped = left.groupBy("block", "tile").cogroup(right.groupBy("block", "tile"))
    return cogrouped.applyInArrow(verify_tile, "a long, b long")


def _assign_blocks(signatures: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each set's cluster ``rank`` and assign it to a block of related, similarly sized sets."""
    rank_expr = f"shiftleft(bigint(log2(count(*))), {_SET_ID_BITS}) + clan AS rank"
    ranked = Lookup(clusters.groupBy("clan").agg(expr(rank_expr)), ["clan"]).join(
        clusters, stored=True
    )
    capacity = f"greatest(shiftright({_BLOCK_SHINGLES}L, band), 1)"
    banded = signatures.join(ranked.drop("digest"), "set_id").selectExpr(
        "*", "length(bin(size)) band"
    )
    numbered = rank_within_groups(
        banded, ["band"], [expr("pivots[1]"), "clan", "set_id"]
    )
    return numbered.withColumn(
        "block", expr(f"((place - 1) div {capacity}) * 64 + band")
    )


def _find_candidate_blocks(blocked_sets: DataFrame, min_percent: int) -> DataFrame:
    """Find blocks where a set's probes match a higher-ranked cluster and pass the size filter."""
    signature_index = materialize(
        blocked_sets.selectExpr("block", "rank", "size", "explode(shared) AS signature")
        .groupBy("signature", "block")
        .agg(F.max("rank").alias("top_rank"), F.min("size").alias("least_size"))
    )
    probes = blocked_sets.selectExpr(
        "set_id", "clan", "rank", "size", "shareable", "explode(probes) AS signature"
    )
    return (
        probes.join(signature_index, "signature")
        .filter("top_rank > rank")
        .filter(
            f"{100 + min_percent} * shareable >= {min_percent} * (size + least_size)"
        )
        .select("block", "set_id", "clan", "size")
        .distinct()
    )


def _verify_block_candidates(
    probe_table: pa.Table, build_table: pa.Table, min_percent: int
) -> Rows:
    """Yield matching cluster pairs, counting overlaps with an inverted index of the block's shingles."""
    clusters, sets = zip(
        *batch_to_rows(build_table.select(["clan", "shingles"])), strict=True
    )
    clusters, sizes, block_shingles = (
        np.array(clusters),
        np.array(list(map(len, sets))),
        np.concatenate(sets),
    )
    order = block_shingles.argsort()
    block_shingles = block_shingles[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    for cluster, shingles in batch_to_rows(probe_table.select(["clan", "shingles"])):
        ends = block_shingles.searchsorted(shingles, "right")
        lengths = ends - block_shingles.searchsorted(shingles, "left")
        hits = np.repeat(ends - lengths.cumsum(), lengths) + np.arange(lengths.sum())
        overlaps = np.bincount(set_indices[hits], minlength=len(sizes))
        is_match = (100 + min_percent) * overlaps >= min_percent * (
            sizes + len(shingles)
        )
        yield from (
            (cluster, other) for other in set(clusters[is_match].tolist()) - {cluster}
        )


def _assign_components(clusters: DataFrame, cluster_edges: DataFrame) -> DataFrame:
    """Map each ``digest`` to a ``component``, also merging each pivot's cluster with its parent."""
    pivots = clusters.filter("clan <> set_id").selectExpr("clan AS set_id").distinct()
    pivot_edges = clusters.join(pivots, "set_id").selectExpr("set_id AS a", "clan AS b")
    components = connected_components(cluster_edges.union(pivot_edges)).toDF(
        "clan", "component"
    )
    joined = Lookup(components, ["clan"]).join(clusters, "left", stored=True)
    return joined.selectExpr("digest", "coalesce(component, clan) AS component")


def _label_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    grouped = materialize(
        Lookup(components, ["digest"])
        .join(members, "left", stored=True)
        .withColumn("family", expr("coalesce(unhex(hex(component)), digest)"))
        .drop("component", "digest")
    )
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_key)"
    representatives = (
        grouped.filter("size > 0")
        .groupBy("family")
        .agg(expr(f"min({sort_key}) AS first"), count("*").alias("rows"))
        .filter("rows > 1")
        .selectExpr(
            "family", "first.doc_id AS first_id", "first.text_key AS first_text"
        )
    )
    labelled = Lookup(representatives, ["family"]).join(grouped, "left", stored=True)
    return labelled.selectExpr(
        *KEY_COLUMNS,
        "doc_id",
        "size AS n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "first_text IS NULL OR first_text = text_key AND first_id <=> doc_id AS is_first",
    )
