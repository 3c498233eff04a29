"""Reports for rule authors: coverage, untagged pages, change impact and retired tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    expr,
    max_by,
    min_by,
    to_date,
)

from tagloom.functions.text import null_if_empty
from tagloom.operators.lookup import Lookup
from tagloom.operators.ranking import top_n_per_group
from tagloom.operators.rules import parse_rule_versions
from tagloom.plans.warehouse import Warehouse


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys, matched keys, actions and users of every rule and group, even unused ones."""
    warehouse = Warehouse(spark, data_dir)
    tagger = warehouse.tagger()
    key_counts = tagger.rules.groupBy("origin", "rule_id").agg(
        count("*").alias("match_keys")
    )
    match_stats = (
        tagger.items(warehouse.actions("uid", "page", "title"))
        .groupBy("origin", "rule_id")
        .agg(
            countDistinct("match_key").alias("matched_keys"),
            count("*").alias("items"),
            countDistinct(null_if_empty("uid")).alias("users"),
        )
    )
    return key_counts.join(match_stats, ["origin", "rule_id"], "left").fillna(0)


def untagged_pages(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """List each advertiser's most visited untagged pages, as candidates for new rules."""
    warehouse = Warehouse(spark, data_dir)
    actions = warehouse.actions("uid", "sid", "page", "title").filter(
        "sid <> '' AND page <> ''"
    )
    page_stats = (
        warehouse.tagger()
        .untagged(actions)
        .groupBy("sid", "page")
        .agg(
            countDistinct(null_if_empty("uid")).alias("users"),
            count("*").alias("actions"),
        )
    )
    ranked = top_n_per_group(
        page_stats, ["sid"], [desc("users"), desc("actions"), "page"], places
    )
    return ranked.select("sid", "place", "page", "users", "actions")


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log under each page's first and last rule, and compare the audiences.

    Reports how many users each rule id gained and lost through edits to the rule file.
    """
    warehouse = Warehouse(spark, data_dir)
    rule_versions = (
        parse_rule_versions(warehouse.rule_lines())
        .groupBy(col("match_key").alias("page"))
        .agg(
            min_by("rule_id", "line_no").alias("first_id"),
            max_by("rule_id", "line_no").alias("last_id"),
        )
        .withColumn("rule_id", explode(array_distinct(array("first_id", "last_id"))))
    )
    memberships = (
        Lookup(rule_versions, ["page"])
        .join(warehouse.actions("uid", "page").filter("uid <> ''"))
        .groupBy("rule_id", "uid")
        .agg(
            expr("bool_or(rule_id = first_id) AS was_member"),
            expr("bool_or(rule_id = last_id) AS is_member"),
        )
    )
    return memberships.groupBy("rule_id").agg(
        count_if("was_member").alias("users_before"),
        count_if("is_member").alias("users_after"),
        expr("count_if(NOT was_member) AS gained"),
        expr("count_if(NOT is_member) AS lost"),
    )


def retired_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tag ids that remain in user profiles but that no current rule or group assigns.

    These audiences are no longer refreshed. ``last_day`` is the date of the last daily profile
    containing the id, or null if it appears only in the full profile.
    """
    warehouse = Warehouse(spark, data_dir)
    audiences = warehouse.held_ids().groupBy("rule_id")
    audience_stats = audiences.agg(
        countDistinct("uid").alias("users"), F.max(to_date("day_id")).alias("last_day")
    )
    return audience_stats.join(
        warehouse.tagger().rules.select("rule_id").distinct(), "rule_id", "left_anti"
    )
