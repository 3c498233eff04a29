"""Level-wise frequent itemset mining."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from tagloom.operators.lookup import Lookup, get_shuffle_partitions
from tagloom.workspace import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_users: int, max_size: int
) -> DataFrame:
    """Return each sorted ``itemset`` of 2 to ``max_size`` ids with support ``users >= min_users``.

    ``baskets`` must be materialized, with one row per ``uid`` and its distinct ``ids``. Each search
    branch is a frequent itemset plus the basket suffix (``rest``) that could extend it. Infrequent
    extensions are pruned, so the work per basket is bounded by the frequent itemsets, regardless
    of basket size. Itemsets and ids are counted by numeric surrogate key.
    """
    if max_size < 2:
        raise ValueError("an itemset has at least two ids")
    user_items = baskets.select("uid", explode("ids").alias("id"))
    items = _build_frequent_lookup(
        user_items.groupBy("id").agg(count("*").alias("users")), ["id"], min_users
    )
    branches = _deduplicate_baskets(items.join(user_items, stored=True))
    itemsets = items.table.selectExpr("number", "array(id) AS itemset")
    branches = _expand_branches(
        branches.selectExpr("*", "posexplode(rest) AS (position, number)")
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = branches.selectExpr("*", "posexplode(rest) AS (position, item)")
        counts = candidates.groupBy("parent", "item").agg(
            F.sum("copies").alias("users")
        )
        frequent = _build_frequent_lookup(counts, ["parent", "item"], min_users)
        branches = _expand_branches(frequent.join(candidates))
        itemsets = _resolve_itemsets(frequent.table, itemsets, items.table)
        levels.append(itemsets.selectExpr("sort_array(itemset) AS itemset", "users"))
    return reduce(DataFrame.unionByName, levels)


def _build_frequent_lookup(
    counts: DataFrame, keys: list[str], min_users: int
) -> Lookup:
    frequent = counts.filter(col("users") >= min_users)
    return Lookup(frequent.withColumn("number", monotonically_increasing_id()), keys)


def _deduplicate_baskets(user_items: DataFrame) -> DataFrame:
    """Deduplicate baskets and count their ``copies``. Rare ids sort first to keep suffixes short."""
    sorted_items = expr(
        "sort_array(collect_list(struct(users, number))).number AS rest"
    )
    baskets = (
        user_items.groupBy("uid")
        .agg(sorted_items)
        .groupBy("rest")
        .agg(count("*").alias("copies"))
    )
    return materialize(
        baskets.repartition(get_shuffle_partitions(baskets), xxhash64("rest"))
    )


def _expand_branches(matches: DataFrame) -> DataFrame:
    """Create a branch for each itemset ``number`` with a non-empty suffix after ``position``."""
    return matches.filter("position + 1 < size(rest)").selectExpr(
        "copies", "number AS parent", "slice(rest, position + 2, size(rest)) AS rest"
    )


def _resolve_itemsets(
    frequent: DataFrame, parents: DataFrame, items: DataFrame
) -> DataFrame:
    return (
        frequent.join(parents.selectExpr("number AS parent", "itemset"), "parent")
        .join(items.selectExpr("number AS item", "id"), "item")
        .selectExpr("number", "array_append(itemset, id) AS itemset", "users")
    )
