"""Reports on audience size, trend, churn and reach by channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    isnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    to_date,
)

from tagloom.operators import records
from tagloom.operators.profiles import explode_entries
from tagloom.operators.records import DEFAULT_POLICY, ServingPolicy
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import PREVIOUS_SNAPSHOT_DAY, SNAPSHOT_DAY
from tagloom.sources.days import Days
from tagloom.sources.lines import rebalance_lines
from tagloom.workspace import materialize_with_metrics

_TREND_DAYS = 7


def audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each audience's user count, total weight and number of contributing advertisers.

    ``share`` is the audience's size as a fraction of all users with at least one id.
    """
    entries = explode_entries(Warehouse(spark, data_dir).user_profiles())
    per_adv = entries.select("*", posexplode_outer("advs").alias("adv_no", "adv"))
    # In a single pass, find each id's distinct users and advertisers, and all users (null id).
    grouped = per_adv.groupingSets(
        [["rule_id", "uid"], ["rule_id", "adv"], ["uid"]], "rule_id", "uid", "adv"
    ).agg(expr("sum(if(adv_no > 0, 0, weight)) AS weight"))
    counts, metrics = materialize_with_metrics(
        grouped.groupBy("rule_id").agg(
            count("uid").alias("users"),
            expr("sum(weight) FILTER (WHERE uid IS NOT NULL) AS weight"),
            count("adv").alias("advertisers"),
        ),
        everyone=F.max("users"),
    )
    share = col("users") / lit(metrics["everyone"]).cast("bigint")
    return counts.dropna(subset="rule_id").withColumn("share", share)


def audience_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each audience's daily active, first-time and rolling seven-day users.

    A user counts as first-time if the id appears neither on an earlier day nor in the full profile.
    """
    user_tags = Warehouse(spark, data_dir).held_ids()
    members = user_tags.groupBy("uid", "rule_id").agg(
        sort_array(collect_set(to_date("day_id"))).alias("days"),
        bool_or(isnull("day_id")).alias("in_whole"),
    )
    # Each active day covers up to seven days, ending before the user's next active day.
    # A user therefore counts at most once per day, which avoids a distinct count.
    last_covered_day = least(
        date_add("active", _TREND_DAYS - 1),
        date_sub(get("days", col("position") + 1), 1),
    )
    covered_days = members.select(
        "*", posexplode("days").alias("position", "active")
    ).withColumn("age", explode(sequence(lit(0), datediff(last_covered_day, "active"))))
    per_day = covered_days.groupBy(
        "rule_id", date_add("active", "age").alias("day_id")
    ).agg(
        expr("count_if(age = 0) AS users"),
        expr("count_if(age = 0 AND position = 0 AND NOT in_whole) AS first_time"),
        count("*").alias("users_7d"),
    )
    return per_day.filter("users > 0").withColumn(
        "day_id", col("day_id").cast("string")
    )


def audience_churn(
    spark: SparkSession,
    data_dir: str,
    day: str = SNAPSHOT_DAY,
    earlier_day: str = PREVIOUS_SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count retained, new and churned users per served browser audience between two snapshots."""
    warehouse = Warehouse(spark, data_dir)
    earlier, later = (
        warehouse.tags("pc_tags_whole", Days.only(snapshot_day))
        .filter(policy.is_fresh(snapshot_day))
        .withColumn("is_later", lit(is_later))
        for snapshot_day, is_later in ((earlier_day, False), (day, True))
    )
    members = (
        records.pc_tag_ids(rebalance_lines(earlier.unionByName(later)))
        .groupBy("tag_id", "uid")
        .agg(
            expr("bool_or(NOT is_later) AS was_member"),
            expr("bool_or(is_later) AS is_member"),
        )
    )
    transitions = members.groupBy("tag_id").agg(
        expr("count_if(was_member AND is_member) AS stayed"),
        expr("count_if(NOT was_member) AS joined"),
        expr("count_if(NOT is_member) AS departed"),
    )
    return transitions.withColumn(
        "churn_rate", expr("try_divide(departed, departed + stayed)")
    )


def channel_tag_reach(
    spark: SparkSession,
    data_dir: str,
    day: str = SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count each tag's devices and browsers, both as stored in the snapshots and as served."""
    warehouse = Warehouse(spark, data_dir)
    devices = warehouse.tags("app_tags_whole", Days.only(day)).filter(
        records.is_device()
    )
    app_tags = records.explode_tag_ids(devices, col("tags")).select(
        "tag_id",
        lit(True).alias("is_app"),
        col("zuid").alias("store_key"),
        (policy.is_fresh(day) & policy.has_served_credit()).alias("served"),
    )
    pc_tags = records.pc_tag_ids(
        rebalance_lines(warehouse.tags("pc_tags_whole", Days.only(day)))
    ).select(
        "tag_id",
        lit(False).alias("is_app"),
        col("uid").alias("store_key"),
        policy.is_fresh(day).alias("served"),
    )
    members = (
        app_tags.unionByName(pc_tags)
        .groupBy("tag_id", "is_app", "store_key")
        .agg(bool_or("served").alias("served"))
    )
    return members.groupBy("tag_id").agg(
        expr("count_if(is_app) AS app_stored"),
        expr("count_if(is_app AND served) AS app_served"),
        expr("count_if(NOT is_app) AS pc_stored"),
        expr("count_if(NOT is_app AND served) AS pc_served"),
    )
