"""Visitor reports: site traffic, browser features, cohort retention and bot detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    countDistinct,
    count_if,
    datediff,
    explode,
    expr,
    instr,
    split,
)

from tagloom.functions.text import null_if_empty
from tagloom.operators.actions import ORDER
from tagloom.operators.timeline import with_trailing_sum
from tagloom.plans.warehouse import Warehouse
from tagloom.workspace import materialize

_FEATURE_SEPARATOR = "\x00"


def site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actions, orders, users and IP addresses per day and advertiser, with all totals.

    A null ``day_id`` or ``sid`` marks a total. Distinct counts are exact at every level.
    """
    columns = ("day_id", "sid", "action_type", "is_new")
    actions = Warehouse(spark, data_dir).actions(*columns, "uid", "ip")
    # Unpivot each action into one row for its uid and one for its IP. The cube then has one row
    # per visitor and grouping level, so plain row counts give the distinct counts.
    unpivoted = actions.selectExpr(
        *columns, "stack(2, true, uid, false, ip) AS (is_uid, visitor)"
    )
    levels = [["day_id", "sid"], ["day_id"], ["sid"], []]
    visitors = unpivoted.groupingSets(
        [[*level, "is_uid", "visitor"] for level in levels],
        "day_id",
        "sid",
        "is_uid",
        "visitor",
    ).agg(
        count("*").alias("actions"),
        count_if(col("action_type") == ORDER).alias("orders"),
        bool_or(col("is_new") == 1).alias("is_new"),
    )
    # Add a placeholder row so that the grand total exists even for an empty log.
    placeholder = spark.range(1).selectExpr(
        "true AS is_uid", "0L AS actions", "0L AS orders"
    )
    visitors = visitors.unionByName(placeholder, allowMissingColumns=True)
    return visitors.groupBy("day_id", "sid").agg(
        expr("sum(actions) FILTER (WHERE is_uid) AS actions"),
        expr("sum(orders) FILTER (WHERE is_uid) AS orders"),
        expr("count_if(is_uid AND visitor <> '') AS users"),
        expr("count_if(is_uid AND visitor <> '' AND is_new) AS new_users"),
        expr("count_if(NOT is_uid AND visitor <> '') AS addresses"),
    )


def browser_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each advertiser's actions and users by reported browser feature and value."""
    actions = Warehouse(spark, data_dir).actions("sid", "uid", "bfs")
    # A browser sends the same feature string with every action, so pre-aggregate to split it once.
    browsers = actions.groupBy("sid", "uid", "bfs").count()
    features = array_distinct(split("bfs", _FEATURE_SEPARATOR))
    exploded_features = browsers.withColumn("piece", explode(features))
    feature_counts = (
        exploded_features.filter(instr("piece", "=") > 1)
        .groupBy("sid", "piece")
        .agg(
            F.sum("count").alias("actions"),
            countDistinct(null_if_empty("uid")).alias("users"),
        )
    )
    parts = split("piece", "=", 2)
    return feature_counts.select(
        "sid",
        parts[0].alias("feature"),
        parts[1].alias("feature_value"),
        "actions",
        "users",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each day's newly issued cookies are seen again on later days."""
    actions = Warehouse(spark, data_dir).actions("uid", "event_day", "is_new")
    users = (
        actions.filter("uid <> ''")
        .groupBy("uid")
        .agg(
            expr("min(event_day) FILTER (WHERE is_new = 1) AS cohort_day"),
            collect_set("event_day").alias("days"),
        )
    )
    active_counts = (
        users.dropna(subset="cohort_day")
        .select("cohort_day", explode("days").alias("day"))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("users"))
        .filter("days_later >= 0")
    )
    cohort_stats = active_counts.withColumn(
        "cohort_size", F.max("users").over(Window.partitionBy("cohort_day"))
    )
    return cohort_stats.withColumn("retention", expr("users / cohort_size"))


def suspect_users(
    spark: SparkSession, data_dir: str, min_peak: int = 20, max_addresses: int = 10
) -> DataFrame:
    """Find crawlers and shared cookies, whose traffic would distort profiles.

    A uid is flagged if it has at least ``min_peak`` actions in any 60-second sliding window, or
    more than ``max_addresses`` distinct IP addresses. Redelivered log lines are deduplicated.
    """
    actions = Warehouse(spark, data_dir).actions(
        "uid", "ip", "event_time", "fingerprint"
    )
    actions = materialize(
        actions.filter("uid <> '' AND event_time IS NOT NULL").distinct()
    )
    counts_per_second = actions.groupBy("uid", "event_time").count()
    action_stats = (
        with_trailing_sum(counts_per_second, ["uid"], "count", 60)
        .groupBy("uid")
        .agg(
            F.sum("count").alias("actions"), F.max("trailing_sum").alias("peak_minute")
        )
    )
    ip_counts = actions.groupBy("uid").agg(
        countDistinct(null_if_empty("ip")).alias("addresses")
    )
    users = action_stats.join(ip_counts, "uid").select(
        "uid", "actions", "addresses", "peak_minute"
    )
    return users.filter(
        (col("peak_minute") >= min_peak) | (col("addresses") > max_addresses)
    )
