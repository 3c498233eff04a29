"""Parsing of tag lists from external taggers: delimited items of rule id, site and weight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    get,
    lit,
    rtrim,
    split,
    trim,
)

from tagloom.functions.columns import evaluate_once
from tagloom.functions.numbers import truncate_decimal
from tagloom.operators.profile_text import ITEM_SEPARATOR, PART_SEPARATOR


def parse_items(tag_lists: DataFrame) -> DataFrame:
    """Explode non-empty tag lists into one row per item, replacing a null uid with ''.

    ``weight`` is truncated toward zero. It is null if the item has fewer than three parts or its
    weight cannot be cast to a 32-bit integer. In the latter case, ``bad_item`` holds the raw item.
    """
    items = tag_lists.filter("tags <> ''").select(
        coalesce("uid", lit("")).alias("uid"),
        explode(split("tags", ITEM_SEPARATOR)).alias("item"),
    )
    parts = split(rtrim("item", lit(PART_SEPARATOR)), PART_SEPARATOR, 4)
    weight = truncate_decimal(trim(get("parts", 2))).try_cast("int")
    return (
        items.withColumn("parts", evaluate_once(parts))
        .withColumn("weight", weight)
        .selectExpr(
            "uid",
            "get(parts, 0) AS rule_id",
            "get(parts, 1) AS sid",
            "weight",
            "if(size(parts) >= 3 AND weight IS NULL, item, NULL) AS bad_item",
        )
    )


def sum_items(items: DataFrame) -> DataFrame:
    """Aggregate valid items by uid and rule id, and invalid items by uid and ``bad_item``.

    Rows for invalid items have a null id. They preserve users with no valid items and count the
    occurrences of each ``bad_item`` in ``copies``.
    """
    valid_rule_id = expr("if(weight IS NULL, NULL, rule_id) AS rule_id")
    return items.groupBy("uid", valid_rule_id, "bad_item").agg(
        F.sum("weight").alias("weight"),
        expr("sort_array(collect_set(sid) FILTER (WHERE weight IS NOT NULL)) AS advs"),
        count("*").alias("copies"),
    )


def rejected_items(aggregated: DataFrame) -> DataFrame:
    return aggregated.filter("bad_item IS NOT NULL").selectExpr(
        "uid", "'bad_weight' AS reason", "bad_item AS item", "copies"
    )
