"""Approximate quantiles and heavy hitters, computed in one pass with bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    percentile_approx,
    spark_partition_id,
)

from tagloom.plans.warehouse import Warehouse

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

_HOT_FIELDS = ("uid", "ip", "sid", "page")
# This many counters keep the count error below 0.03% of all actions.
_TRACKED_VALUES = 10_000
_MERGE_BRANCHES = 512
# Lower the reporting threshold slightly so that the count error causes no false negatives.
_REPORTING_MARGIN = 0.9


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each audience's weight quantiles, to set thresholds for light and heavy users."""
    quantiles = percentile_approx(
        "weight", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    audiences = (
        Warehouse(spark, data_dir)
        .holdings()
        .groupBy("rule_id")
        .agg(count("*").alias("users"), quantiles.alias("quantiles"))
    )
    quantile_columns = [
        col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)
    ]
    return audiences.select("rule_id", "users", *quantile_columns)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the cookies, IPs, advertisers and pages with about ``min_share`` of all actions or more.

    Each task keeps a fixed-size top-k sketch per field, and only the sketches are shuffled. They
    are merged in a two-level tree aggregation, so that no single task receives all of them.
    """
    share_threshold = min_share * _REPORTING_MARGIN
    top_k = math.ceil(1 / share_threshold)
    actions = Warehouse(spark, data_dir).actions(*_HOT_FIELDS)
    sketches = (
        actions.unpivot([], list(_HOT_FIELDS), "field", "field_value")
        .withColumn("branch", spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("field", "branch")
        .agg(
            count("*").alias("total"),
            expr(
                f"approx_top_k_accumulate(field_value, {_TRACKED_VALUES}) AS counters"
            ),
        )
        .groupBy("field")
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(counters, {_TRACKED_VALUES}) AS counters"),
        )
        .withColumn("hot", expr(f"approx_top_k_estimate(counters, {top_k})"))
    )
    return (
        sketches.select("field", "total", inline("hot").alias("field_value", "actions"))
        .filter(col("actions") >= col("total") * share_threshold)
        .drop("total")
    )
