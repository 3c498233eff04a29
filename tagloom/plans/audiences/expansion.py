"""Lookalike expansion: finding users whose tags are similar to those of an audience's members."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, size

from tagloom.operators.actions import ORDER
from tagloom.operators.lookup import Lookup
from tagloom.operators.neighbours import find_similar_sets
from tagloom.plans.warehouse import Warehouse
from tagloom.workspace import materialize


def audience_expansion(
    spark: SparkSession, data_dir: str, iterations: int = 10, restart: float = 0.15
) -> DataFrame:
    """Propagate scores from known buyers through shared tags to find similar users.

    Buyers have a seed score of 1 and other users 0. Each iteration sets an id's score to the mean
    score of its users, then sets a user's score to a weighted average of their seed score (with
    weight ``restart``) and the mean score of their ids.
    """
    warehouse = Warehouse(spark, data_dir)
    orders = warehouse.actions("uid", "action_type").filter(col("action_type") == ORDER)
    buyers = orders.selectExpr("uid", "true AS is_seed").distinct()
    users = materialize(
        warehouse.id_sets().join(buyers, "uid", "left").fillna({"is_seed": False})
    )
    seed_score = col("is_seed").cast("double")
    score = restart * seed_score + (1 - restart) * avg("id_score").over(
        Window.partitionBy("uid")
    )

    # Keep user-id edges partitioned and sorted by user, so iterations shuffle only per-id sums.
    by_user = users.repartition("uid").sortWithinPartitions("uid")
    edges = by_user.selectExpr(
        "uid", "is_seed", "posexplode(ids) AS (position, rule_id)"
    ).persist()
    try:
        scored = edges.withColumn("score", seed_score)
        for _ in range(iterations):
            id_scores = scored.groupBy("rule_id").agg(avg("score").alias("id_score"))
            scored = (
                Lookup(id_scores, ["rule_id"])
                .join(edges, stored=True)
                .withColumn("score", score)
            )
        return materialize(
            scored.filter("position = 0").select("uid", "is_seed", "score")
        )
    finally:
        edges.unpersist()


def similar_users(
    spark: SparkSession,
    data_dir: str,
    min_ids: int = 5,
    min_jaccard: float = 0.5,
    neighbours: int = 5,
) -> DataFrame:
    """Find up to ``neighbours`` Jaccard-similar users per user with at least ``min_ids`` ids."""
    baskets = Warehouse(spark, data_dir).id_sets().filter(size("ids") >= min_ids)
    return find_similar_sets(baskets, min_jaccard, neighbours)
