"""Find a limited number of similar users per user by the Jaccard similarity of their id sets.

Users with identical sets are neighbours of each other, so only distinct sets are searched. Prefix
filtering assigns each set to the buckets of its rarest ids, so two similar sets are co-located in
the bucket of their rarest shared id. Sets are compared within the bucket, so only sets and a few
links per set are shuffled, never candidate pairs. Oversized buckets are split into blocks. Each set
probes these in rounds of increasing width and stops once it has enough neighbours. No search is
truncated before that, so the row count is exact at any scale.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    sort_array,
    struct,
)

from tagloom.operators.lookup import Lookup, get_shuffle_partitions
from tagloom.operators.ranking import rank_within_groups, top_n_per_group
from tagloom.operators.set_blocks import FLOAT_TOLERANCE, find_links_in_block
from tagloom.workspace import materialize, materialized

# Approximate maximum number of ids per block. An average bucket holds up to a quarter of this.
_BLOCK_IDS = 1 << 22
_MIN_BUCKETS = 256
# Maximum number of blocks a set probes per round, which bounds the size of the shuffle files.
_MAX_PROBE_WIDTH = 8


def find_similar_sets(baskets: DataFrame, min_jaccard: float, k: int) -> DataFrame:
    """Return ``k`` neighbours per user as rows of ``uid``, ``neighbour_uid`` and exact ``jaccard``.

    ``baskets`` has one row per ``uid`` with its distinct ``ids``. A user gets fewer rows only if
    fewer than ``k`` other users reach ``min_jaccard``.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    users = materialize(
        baskets.filter("size(ids) > 0").withColumn("ids", sort_array("ids"))
    )
    # Each distinct set is keyed by its smallest uid. At most k + 1 users per set are ever needed.
    users_by_set = top_n_per_group(users, ["ids"], ["uid"], k + 1).groupBy("ids")
    member_uids = sort_array(collect_list("uid")).alias("holders")
    sets = Lookup(users_by_set.agg(F.min("uid").alias("uid"), member_uids), ["uid"])
    links = _search_similar_sets(sets, min_jaccard, k).unionByName(
        sets.table.filter("size(holders) > 1").selectExpr(
            "uid", "uid neighbour_uid", "1D jaccard"
        )
    )
    candidates = Lookup(_get_candidate_users(links, sets, k + 1), ["ids"]).join(
        users, stored=True
    )
    neighbours_expr = (
        f"slice(filter(offers, offer -> offer.neighbour_uid <> uid), 1, {k})"
    )
    neighbours = candidates.selectExpr("uid", f"inline({neighbours_expr})")
    return neighbours.select("uid", "neighbour_uid", "jaccard")


def _get_candidate_users(links: DataFrame, sets: Lookup, most: int) -> DataFrame:
    """For each set's ``ids``, return up to ``most`` users of its linked sets, most similar first."""
    linked_sets = sets.join(
        links.selectExpr("uid AS seeker", "neighbour_uid AS uid", "jaccard")
    )
    by_similarity = sort_array(
        collect_list(struct("jaccard", "neighbour_uid")), asc=False
    )
    candidates = (
        linked_sets.selectExpr(
            "seeker AS uid", "explode(holders) AS neighbour_uid", "jaccard"
        )
        .groupBy("uid")
        .agg(F.slice(by_similarity, 1, most).alias("offers"))
    )
    return sets.join(candidates).select("ids", "offers")


def _search_similar_sets(sets: Lookup, min_jaccard: float, k: int) -> DataFrame:
    bucketed, max_blocks = _assign_buckets(_by_rarity(sets.table), min_jaccard)
    same_block = bucketed.selectExpr(
        "*", "0 AS offset", "true AS seeking", "true AS offered"
    )
    top_links = _best(_find_similar_pairs(same_block, min_jaccard, k), k)
    for offsets in _iter_probe_offsets(max_blocks):
        offset_expr = f"explode(sequence({offsets.start}, least(blocks, {offsets.stop}) - 1)) AS offset"
        oversized = bucketed.filter(col("blocks") > offsets.start)
        completed = top_links.filter(col("place") == k).select("uid")
        with materialized(oversized.join(completed, "uid", "left_anti")) as pending:
            if pending.isEmpty():
                break
            probes = pending.selectExpr(
                "*", offset_expr, "true AS seeking", "false AS offered"
            )
            probes = probes.withColumn("block", expr("(block + offset) % blocks"))
            candidates = oversized.selectExpr(
                "*", offset_expr, "false AS seeking", "true AS offered"
            )
            links = _find_similar_pairs(probes.unionByName(candidates), min_jaccard, k)
            top_links = _best(links.unionByName(top_links.drop("place")), k)
    return top_links.drop("place")


def _by_rarity(sets: DataFrame) -> DataFrame:
    """Replace each set's ``ids`` with their sorted frequency ranks, ranking the rarest id first."""
    set_items = sets.filter("uid IS NOT NULL").select("uid", explode("ids").alias("id"))
    ranks = rank_within_groups(set_items.groupBy("id").count(), [], ["count", "id"])
    rank_lookup = Lookup(ranks.selectExpr("id", "int(place) AS number"), ["id"])
    ids = sort_array(collect_list("number")).alias("ids")
    return materialize(rank_lookup.join(set_items, stored=True).groupBy("uid").agg(ids))


def _assign_buckets(sets: DataFrame, min_jaccard: float) -> tuple[DataFrame, int]:
    """Return a row per set and ``bucket`` with its ``block`` of ``blocks``, and max ``blocks``."""
    # Prefix filter: any sufficiently similar set must share an id within a prefix of this length.
    prefix_len = f"size(ids) + 1 - greatest(int(ceil(size(ids) * {min_jaccard}D - {FLOAT_TOLERANCE}D)), 1)"
    total_ids = sets.selectExpr(
        f"nvl(sum(bigint(size(ids)) * least({prefix_len}, {_MIN_BUCKETS})), 0)"
    )
    num_buckets = max(_MIN_BUCKETS, 4 * total_ids.first()[0] // _BLOCK_IDS)
    buckets = f"array_distinct(transform(slice(ids, 1, {prefix_len}), id -> id % {num_buckets}))"
    bucketed = sets.selectExpr(
        "uid", "ids", f"{num_buckets} AS buckets", f"explode({buckets}) AS bucket"
    )
    block_counts = Lookup(
        bucketed.groupBy("bucket").agg(
            expr(f"int(ceil(sum(size(ids)) / {_BLOCK_IDS})) AS blocks")
        ),
        ["bucket"],
        most=expr("coalesce(max(blocks), 0)"),
    )
    block = expr("int(pmod(xxhash64(bucket, uid), blocks))")
    return (
        block_counts.join(bucketed, stored=True).withColumn("block", block),
        block_counts.figures["most"],
    )


def _iter_probe_offsets(max_blocks: int) -> Iterator[range]:
    """Yield the block offsets to probe in each round, relative to the probing set's own block."""
    offsets = range(1)
    while offsets.stop < max_blocks:
        offsets = range(
            offsets.stop, offsets.stop + min(2 * len(offsets), _MAX_PROBE_WIDTH)
        )
        yield offsets


def _find_similar_pairs(sets: DataFrame, min_jaccard: float, k: int) -> DataFrame:
    """Return up to ``k`` links from each ``seeking`` set to the ``offered`` sets in its block."""
    block_keys = ["bucket", "block", "offset"]
    schema = sets.selectExpr(
        "uid", "uid AS neighbour_uid", "double(NULL) AS jaccard"
    ).schema
    blocks = (
        sets.drop("blocks")
        .repartition(get_shuffle_partitions(sets), *block_keys)
        .groupBy(*block_keys)
    )
    return blocks.applyInArrow(
        lambda block: find_links_in_block(block, min_jaccard, k), schema
    )


def _best(links: DataFrame, k: int) -> DataFrame:
    distinct_links = links.repartition("uid").distinct()
    return materialize(
        top_n_per_group(distinct_links, ["uid"], [desc("jaccard"), "neighbour_uid"], k)
    )
