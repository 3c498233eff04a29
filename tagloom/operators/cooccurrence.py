"""Co-occurrence counts: the number of users who have both items of a pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from tagloom.operators.lookup import Lookup, get_shuffle_partitions

_TILE_SIDE = 128
_MASK_BITS = 63


def count_cooccurrences(
    baskets: DataFrame, col_a: str, col_b: str, min_users: int
) -> DataFrame:
    """Return exact co-occurrence counts between the items in ``col_a`` and ``col_b``.

    ``baskets`` must be materialized, with one row per ``uid`` and an array of distinct items in
    each of the two columns. If both name the same column, each pair appears once, with
    ``item_a < item_b``. Returns ``item_a``, ``item_b``, ``shared_users`` (at least ``min_users``)
    and the per-item user counts ``users_a`` and ``users_b``.

    This is a sparse matrix product, with these optimizations to limit skew from large baskets:

    * Infrequent items are filtered out first.
    * The ``min_users - 1`` largest baskets (e.g. shared cookies) skip pair generation. They cannot
      make a pair frequent on their own, so their counts are added later from a per-item bitmask.
    * The remaining baskets are split into tiles of bounded size and distributed across all tasks.
    * Pairs are aggregated map-side, so only partial counts are shuffled.
    """
    pair_count = size(col_a).cast("bigint") * size(col_b)
    largest = (
        baskets.orderBy(pair_count.desc(), "uid")
        .select("uid")
        .take(min(min_users - 1, _MASK_BITS))
    )
    user_bit = lit(0).cast("bigint")
    for position, (uid,) in enumerate(largest):
        user_bit = when(col("uid") == uid, 1 << position).otherwise(user_bit)
    baskets = baskets.withColumn("bit", user_bit)

    items_a, filtered_a = _find_frequent_items(baskets, col_a, min_users)
    if col_a == col_b:
        items_b = items_a
        basket_pairs = filtered_a.selectExpr("uid", "items AS a", "items AS b")
    else:
        items_b, filtered_b = _find_frequent_items(baskets, col_b, min_users)
        basket_pairs = filtered_a.toDF("uid", "a").join(
            filtered_b.toDF("uid", "b"), "uid"
        )
    counts = _count_tile_pairs(basket_pairs, ascending=col_a == col_b)
    pairs = counts.filter(col("count") >= min_users - len(largest))

    for side, items in (("a", items_a), ("b", items_b)):
        joined = items.join(pairs.withColumnRenamed(f"item_{side}", "item"))
        pairs = joined.withColumnsRenamed(
            {name: f"{name}_{side}" for name in items.table.columns}
        )
    shared_users = "count + bit_count(mask_a & mask_b) AS shared_users"
    cooccurrences = pairs.selectExpr(
        "item_a", "item_b", shared_users, "users_a", "users_b"
    )
    return cooccurrences.filter(col("shared_users") >= min_users)


def _find_frequent_items(
    baskets: DataFrame, column: str, min_users: int
) -> tuple[Lookup, DataFrame]:
    """Return a lookup of frequent items, and the baskets not in the bitmask filtered to them."""
    user_items = baskets.select("uid", "bit", explode(column).alias("item"))
    item_counts = user_items.groupBy("item").agg(
        count("*").alias("users"), bit_or("bit").alias("mask")
    )
    items = Lookup(item_counts.filter(col("users") >= min_users), ["item"])
    filtered = items.join(user_items.filter("bit = 0"), "left_semi", stored=True)
    return items, filtered.groupBy("uid").agg(
        sort_array(collect_set("item")).alias("items")
    )


def _count_tile_pairs(basket_pairs: DataFrame, ascending: bool) -> DataFrame:
    tiles = basket_pairs.withColumn("a", _explode_slices("a")).withColumn(
        "b", _explode_slices("b")
    )
    if ascending:
        tiles = tiles.filter("a[0] <= b[0]")
    pairs = (
        tiles.repartition(
            get_shuffle_partitions(tiles), "uid", col("a")[0], col("b")[0]
        )
        .select(explode("a").alias("item_a"), "b")
        .select("item_a", explode("b").alias("item_b"))
    )
    if ascending:
        pairs = pairs.filter("item_a < item_b")
    return pairs.groupBy("item_a", "item_b").count()


def _explode_slices(column: str) -> Column:
    starts = sequence(lit(1), size(column), lit(_TILE_SIDE))
    return explode(transform(starts, lambda start: F.slice(column, start, _TILE_SIDE)))
