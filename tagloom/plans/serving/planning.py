"""Serving store planning: expected state, expiry forecasts and resharding estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    countDistinct,
    date_add,
    explode,
    least,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    split,
    struct,
    to_date,
)

from tagloom.functions.numbers import from_base62, integer_divide
from tagloom.functions.wire import shard_of
from tagloom.operators import records
from tagloom.operators.records import DEFAULT_POLICY, ServingPolicy
from tagloom.plans.serving.exports import get_latest_pc_records, build_snapshot_commands
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import (
    LAST_INCREMENT_DAY,
    SECONDS_PER_DAY,
    SNAPSHOT_DAY,
    shift_day,
)
from tagloom.sinks.tables import write_table
from tagloom.sources.days import Days


def store_expected_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    last_day: str = LAST_INCREMENT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the expected state of the browser stores, for validation or recovery.

    Replays the snapshot of ``day`` and the increments up to ``last_day``. Each record fully
    overwrites its key, and records that expire by the day after ``last_day`` are excluded. The
    output is partitioned by shard.
    """
    warehouse = Warehouse(spark, data_dir)
    unexpired = expected_records(warehouse, day, last_day, policy)
    return write_table(
        unexpired, warehouse.output(out_dir, "expected_state"), ["partition_id"]
    )


def expected_records(
    warehouse: Warehouse, day: str, last_day: str, policy: ServingPolicy
) -> DataFrame:
    """Return the rows of ``store_expected_state`` without writing them."""
    snapshot = (
        get_latest_pc_records(warehouse, day, policy)
        .drop("updtime")
        .withColumn("day_id", lit(day))
    )
    increments = warehouse.tags("pc_tags_incr", Days.after(day, last_day))
    all_records = snapshot.unionByName(
        records.build_pc_incr_records(increments, policy, ["day_id"])
    )
    ttl_days = integer_divide("ttl_seconds", SECONDS_PER_DAY).cast("int")
    state = records.latest_per_key(all_records, "day_id").select(
        col("store_key").alias("uid"),
        "store_value",
        to_date("day_id").alias("loaded_on"),
        date_add(to_date("day_id"), ttl_days).alias("expires_on"),
        shard_of("store_key", policy.shards).alias("partition_id"),
    )
    return state.filter(col("expires_on") > to_date(lit(shift_day(last_day, 1))))


def expiry_forecast(
    spark: SparkSession,
    data_dir: str,
    day: str = SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast daily expiring and remaining users per browser audience, assuming no refresh."""
    horizon_days = policy.fresh_days
    ttl_days = least(
        integer_divide("ttl_seconds", SECONDS_PER_DAY), lit(horizon_days + 1)
    ).cast("int")
    ttl_histograms = (
        get_latest_pc_records(Warehouse(spark, data_dir), day, policy)
        .select(
            ttl_days.alias("lifetime"), explode(split("store_value", ",")).alias("code")
        )
        .groupBy("code", "lifetime")
        .agg(count("*").alias("users"))
        .groupBy("code")
        .agg(map_from_entries(collect_list(struct("lifetime", "users"))).alias("users"))
    )
    forecast_days = ttl_histograms.select(
        from_base62(col("code")).alias("tag_id"),
        explode(sequence(lit(1), lit(horizon_days))).alias("days_ahead"),
        "users",
    )
    return forecast_days.selectExpr(
        "tag_id",
        "days_ahead",
        "coalesce(users[days_ahead], 0) AS expiring",
        "aggregate(map_values(map_filter(users, (lifetime, n) -> lifetime > days_ahead)),"
        " 0L, (total, n) -> total + n) AS remaining",
    )


def reshard_plan(
    spark: SparkSession,
    data_dir: str,
    day: str = SNAPSHOT_DAY,
    new_shards: int = 16,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count records, keys and bytes per channel, old and new shard, given ``new_shards`` stores."""
    by_shard_pair = build_snapshot_commands(
        Warehouse(spark, data_dir), day, policy
    ).groupBy(
        "channel",
        col("partition_id").alias("old_shard"),
        shard_of("store_key", new_shards).alias("new_shard"),
    )
    return by_shard_pair.agg(
        count("*").alias("records"),
        countDistinct("store_key").alias("store_keys"),
        F.sum(octet_length("kv") + 1).alias("bytes"),
    )
