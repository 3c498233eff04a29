"""Measure the hit rate of the browser stores against actual visitor traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    date_add,
    expr,
    lit,
    struct,
    to_date,
)

from tagloom.operators.records import (
    DEFAULT_POLICY,
    ServingPolicy,
    has_pc_tags,
    is_browser,
)
from tagloom.plans.warehouse import Warehouse


def serving_hit_rate(
    spark: SparkSession, data_dir: str, policy: ServingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Replay the action log against all browser loads to measure store hits and record age.

    Each action is matched to its user's latest record loaded before the event day. ``outcome`` is
    ``hit`` if that record expires after the event day, ``expired`` otherwise, and ``unknown`` if
    there is no record. Results are grouped by event day, advertiser and outcome. ``mean_age`` is
    the mean number of days since the record was loaded.
    """
    data = Warehouse(spark, data_dir)
    # Pre-aggregate both join sides: each user has one history, and one row per day and advertiser.
    visits = (
        data.actions("uid", "sid", "event_day")
        .filter("uid <> '' AND event_day IS NOT NULL")
        .groupBy("uid", "event_day", "sid")
        .count()
    )
    outcome_expr = """CASE WHEN record IS NULL THEN 'unknown'
        WHEN record.expires_on > event_day THEN 'hit' ELSE 'expired' END AS outcome"""
    return (
        visits.join(_build_load_histories(data, policy), "uid", "left")
        .withColumn(
            "record", expr("array_max(filter(loads, l -> l.loaded_on < event_day))")
        )
        .groupBy("event_day", "sid", expr(outcome_expr))
        .agg(
            F.sum("count").alias("actions"),
            count("*").alias("users"),
            expr(
                "sum(count * datediff(event_day, record.loaded_on)) / sum(count) AS mean_age"
            ),
        )
    )


def _build_load_histories(data: Warehouse, policy: ServingPolicy) -> DataFrame:
    """Collect each uid's ``loads``, at most two per day, as structs that compare in load order."""
    whole_df, incr_df = (
        data.tags(f"pc_tags_{mode}")
        .filter(is_browser() & has_pc_tags())
        .withColumns({"loaded_on": to_date("day_id"), "is_incr": lit(mode == "incr")})
        for mode in ("whole", "incr")
    )
    whole_df = whole_df.withColumn("expires_on", date_add("updtime", policy.fresh_days))
    incr_df = incr_df.withColumn(
        "expires_on", date_add("loaded_on", policy.pc_lifetime_days)
    )
    return (
        incr_df.unionByName(whole_df.filter("expires_on > loaded_on").drop("updtime"))
        .groupBy("uid", "loaded_on", "is_incr")
        .agg(F.max("expires_on").alias("expires_on"))
        .groupBy("uid")
        .agg(collect_list(struct("loaded_on", "is_incr", "expires_on")).alias("loads"))
    )
