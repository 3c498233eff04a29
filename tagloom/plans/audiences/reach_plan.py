"""Greedy maximum coverage: selecting the audiences that reach most of an advertiser's visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tagloom.operators.lookup import Lookup
from tagloom.plans.warehouse import Warehouse
from tagloom.workspace import materialize


def audience_reach_plan(
    spark: SparkSession, data_dir: str, picks: int = 10
) -> DataFrame:
    """Greedily select up to ``picks`` audiences per advertiser by incremental reach.

    Ties are broken by the smallest id, and a plan ends early when no id adds reach. ``reached`` is
    the cumulative reach at each ``place``, and ``share`` is its fraction of all the advertiser's
    visitors, including those without a profile. Each iteration scans the visitors once to select
    the next audience for all advertisers.
    """
    warehouse = Warehouse(spark, data_dir)
    visits = (
        warehouse.actions("uid", "sid").filter("uid <> '' AND sid <> ''").distinct()
    )
    # Pre-aggregate each advertiser's visitors by id set.
    visitors = materialize(
        visits.join(warehouse.id_sets(), "uid", "left").groupBy("sid", "ids").count()
    )
    empty_plan = expr(
        "cast(array() AS array<struct<rule_id string, added bigint>>) AS plan"
    )
    plans = Lookup(
        visitors.groupBy("sid").agg(F.sum("count").alias("total"), empty_plan), ["sid"]
    )
    for _ in range(picks):
        plans = Lookup(_with_next_pick(plans, visitors), ["sid"])
    reach_sql = (
        "aggregate(slice(plan.added, 1, pos + 1), 0L, (sum, added) -> sum + added)"
    )
    return plans.table.selectExpr("*", "posexplode(plan)").selectExpr(
        "sid",
        "pos + 1 AS place",
        "col.*",
        f"{reach_sql} AS reached",
        f"{reach_sql} / total AS share",
    )


def _with_next_pick(plans: Lookup, visitors: DataFrame) -> DataFrame:
    next_picks = (
        plans.join(visitors, stored=True)
        .filter("NOT arrays_overlap(ids, plan.rule_id)")
        .selectExpr("sid", "count", "explode(ids) AS rule_id")
        .groupBy("sid", "rule_id")
        .agg(F.sum("count").alias("added"))
        .groupBy("sid")
        .agg(expr("min_by(struct(rule_id, added), (-added, rule_id)) AS pick"))
    )
    joined = plans.table.join(next_picks, "sid", "left")
    return joined.selectExpr(
        "sid", "total", "array_compact(array_append(plan, pick)) AS plan"
    )
