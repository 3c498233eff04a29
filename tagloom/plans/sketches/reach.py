"""Distinct user estimates computed from stored sketches instead of user-level data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from tagloom.operators.increments import with_uid
from tagloom.operators.lookup import get_shuffle_partitions
from tagloom.operators.membership import build_bloom_filter, with_membership
from tagloom.operators.records import pc_tag_ids
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.tables import write_table
from tagloom.sources.days import Days
from tagloom.sources.lines import rebalance_lines

# HyperLogLog with 2^13 registers: at most 8 KB, with a standard error of 1.2%.
_REACH_PRECISION = 13
# Theta sketches of 2^14 hashes: about 128 KB, and exact up to that many visitors.
_OVERLAP_PRECISION = 14
_SITES_PER_BLOCK = 32


def build_reach_sketches(pc_tags: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of browser uids per ``tag_id`` and ``day_id``."""
    sketch = hll_sketch_agg("uid", _REACH_PRECISION).alias("sketch")
    return pc_tag_ids(pc_tags).groupBy("tag_id", "day_id").agg(sketch)


def estimate_reach(sketches: DataFrame, days: Days) -> DataFrame:
    """Estimate each tag's distinct ``users`` over a date range by merging its daily sketches."""
    users = hll_sketch_estimate(hll_union_agg("sketch")).alias("users")
    return days.select(sketches).groupBy("tag_id").agg(users)


def approx_audience_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each browser audience's daily and cumulative distinct users.

    Stores one sketch per tag and day and computes the estimates from those alone, as
    ``estimate_reach`` does for any other date range.
    """
    warehouse = Warehouse(spark, data_dir)
    sketches = build_reach_sketches(rebalance_lines(warehouse.tags("pc_tags_incr")))
    stored_sketches = write_table(
        sketches, warehouse.output(out_dir, "reach_summaries")
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("tag_id").orderBy("day_id")
    )
    return stored_sketches.select(
        "tag_id",
        "day_id",
        hll_sketch_estimate("sketch").alias("users_day"),
        hll_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )


def approx_site_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the visitor intersection and union sizes for every pair of advertisers.

    Stores one bounded-size Theta sketch per advertiser and compares only the sketches, so the
    cost of the pairwise comparison does not grow with the log.
    """
    warehouse = Warehouse(spark, data_dir)
    visits = warehouse.actions("uid", "sid").filter("uid <> '' AND sid <> ''")
    sketch = theta_sketch_agg("uid", _OVERLAP_PRECISION).alias("sketch")
    stored_sketches = write_table(
        visits.groupBy("sid").agg(sketch), warehouse.output(out_dir, "site_summaries")
    )
    pairs = _site_pairs(
        stored_sketches.withColumn("users", theta_sketch_estimate("sketch"))
    )
    overlap = theta_sketch_estimate(theta_intersection("a.sketch", "b.sketch"))
    return pairs.withColumn(
        "shared_users", least(overlap, "a.users", "b.users")
    ).selectExpr(
        "least(a.sid, b.sid) AS sid_a",
        "greatest(a.sid, b.sid) AS sid_b",
        "shared_users",
        "a.users + b.users - shared_users AS either_users",
    )


def approx_known_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each daily uid against a stored Bloom filter of the uids in the full profile.

    There are no false negatives, and the false positive rate is below 1%.
    """
    warehouse = Warehouse(spark, data_dir)
    bloom_filter = build_bloom_filter(with_uid(warehouse.whole_lines()), "uid")
    stored_filter = write_table(
        bloom_filter, warehouse.output(out_dir, "known_users_filter")
    )
    users = with_uid(warehouse.daily_lines()).select("uid").distinct()
    return with_membership(users, "uid", stored_filter, "maybe_known")


def _site_pairs(sites: DataFrame) -> DataFrame:
    """Return unique site pairs as ``a`` and ``b``, self-joining in blocks to keep tasks small."""
    num_blocks = sites.count() // _SITES_PER_BLOCK + 1
    sites = sites.withColumn("block", pmod(F.hash("sid"), lit(num_blocks)))
    a = sites.selectExpr(
        "*", "block AS low", f"explode(sequence(block, {num_blocks - 1})) AS high"
    )
    b = sites.selectExpr("*", "explode(sequence(0, block)) AS low", "block AS high")
    a, b = (
        side.repartition(get_shuffle_partitions(side), "low", "high") for side in (a, b)
    )
    candidate_pairs = a.alias("a").join(b.alias("b").hint("merge"), ["low", "high"])
    return candidate_pairs.filter("low < high OR a.sid < b.sid")
