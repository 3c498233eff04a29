"""Co-occurrence analysis between interests, and between interests and advertisers."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode_outer,
    size,
)

from tagloom.operators.cooccurrence import count_cooccurrences
from tagloom.operators.itemsets import find_frequent_itemsets
from tagloom.operators.profile_text import PART_SEPARATOR
from tagloom.operators.profiles import explode_entries
from tagloom.plans.warehouse import Warehouse
from tagloom.workspace import materialize_with_metrics


def audience_overlap(
    spark: SparkSession, data_dir: str, min_users: int = 3
) -> DataFrame:
    """Measure the overlap of each pair of audiences that share at least ``min_users`` users.

    ``lift`` is the ratio of the observed overlap to that expected for independent audiences.
    """
    baskets, total_users = _materialize_and_count(Warehouse(spark, data_dir).id_sets())
    return count_cooccurrences(baskets, "ids", "ids", min_users).selectExpr(
        "item_a AS rule_a",
        "item_b AS rule_b",
        "shared_users",
        "users_a",
        "users_b",
        "shared_users / (users_a + users_b - shared_users) AS jaccard",
        f"double(shared_users) * {total_users} / (double(users_a) * users_b) AS lift",
    )


def advertiser_audiences(
    spark: SparkSession, data_dir: str, min_users: int = 3
) -> DataFrame:
    """Report the interests of each advertiser's visitors, including those tagged on other sites.

    ``affinity`` is an id's frequency among those visitors relative to its frequency in all users.
    """
    entries = explode_entries(Warehouse(spark, data_dir).user_profiles())
    baskets, total_users = _materialize_and_count(
        entries.select("uid", "rule_id", explode_outer("advs").alias("sid"))
        .groupBy("uid")
        .agg(collect_set("sid").alias("sids"), collect_set("rule_id").alias("ids"))
    )
    return count_cooccurrences(baskets, "sids", "ids", min_users).selectExpr(
        "item_a AS sid",
        "item_b AS rule_id",
        "shared_users AS users",
        "users_a AS visitors",
        f"(shared_users / users_a) / (users_b / {total_users}) AS affinity",
    )


def tag_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.005,
    min_users: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of ids as candidates for packaged audiences.

    An itemset must cover at least ``min_users`` users and a ``min_support`` fraction of all users.
    """
    baskets, total_users = _materialize_and_count(Warehouse(spark, data_dir).id_sets())
    min_count = max(min_users, math.ceil(total_users * Fraction(str(min_support))))
    return find_frequent_itemsets(baskets, min_count, max_size).select(
        array_join("itemset", PART_SEPARATOR).alias("rule_ids"),
        size("itemset").alias("set_size"),
        "users",
        (col("users") / total_users).alias("support"),
    )


def _materialize_and_count(baskets: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(baskets, users=count("*"))
    return materialized, metrics["users"]
