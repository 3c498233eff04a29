"""Export tag tables as sharded files that the key-value stores load directly.

There are two channels, app devices and browsers (``pc``), and two modes: a daily increment
(``incr``) and a snapshot of all users (``whole``). An export reads only its day's partition and
overwrites its entire output folder, so no stale shards remain from a previous export.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, isnull, lit, when

from tagloom.folders import Folder
from tagloom.functions.wire import delete_command
from tagloom.operators import records
from tagloom.operators.ranking import rank_within_groups
from tagloom.operators.records import DEFAULT_POLICY, ServingPolicy
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import PREVIOUS_SNAPSHOT_DAY, SNAPSHOT_DAY
from tagloom.sinks.tables import write_report
from tagloom.sinks.text import write_shards
from tagloom.sources.days import Days
from tagloom.sources.lines import rebalance_lines
from tagloom.workspace import materialize

CHANNELS = ("app", "pc")
MODES = ("incr", "whole")


def export_records(
    data: Warehouse, channel: str, mode: str, day: str, policy: ServingPolicy
) -> DataFrame:
    """Build the distinct records for a channel and mode, before encoding them as load commands."""
    tags_df = data.tags(f"{channel}_tags_{mode}", Days.only(day))
    if channel == "app":
        servable_df = (
            records.filter_servable_app_rows(tags_df, day, policy)
            if mode == "whole"
            else tags_df
        )
        return records.build_app_records(servable_df, policy)
    if mode == "whole":
        servable_df = rebalance_lines(
            records.filter_servable_pc_rows(tags_df, day, policy)
        )
        return records.build_pc_whole_records(servable_df, day, policy)
    return records.build_pc_incr_records(tags_df, policy)


def get_latest_pc_records(
    data: Warehouse, day: str, policy: ServingPolicy
) -> DataFrame:
    """Return the most recently updated record for each browser in the snapshot for ``day``."""
    return records.latest_per_key(
        export_records(data, "pc", "whole", day, policy), "updtime"
    )


def build_snapshot_commands(
    data: Warehouse, day: str, policy: ServingPolicy
) -> DataFrame:
    """Build load commands for the app and browser snapshots of ``day``, labeled by ``channel``."""
    app_df, pc_df = (
        export_records(data, channel, "whole", day, policy).select(
            lit(channel).alias("channel"), *records.RECORD_COLUMNS
        )
        for channel in CHANNELS
    )
    return records.with_load_commands(app_df.unionByName(pc_df), policy)


def publish_shards(commands: DataFrame, out: Folder, num_writers: int) -> DataFrame:
    """Materialize the commands, write them as shards and return exactly the rows written."""
    commands = materialize(commands)
    write_shards(commands, out, num_writers)
    return commands


def export_app_incr(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export one day's app tags: one record per device and distinct tag list, with a 45-day TTL."""
    return _export(Warehouse(spark, data_dir), "app", "incr", out_dir, day, policy)


def export_app_whole(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export the app snapshot's recently updated devices whose credit is low or very high."""
    return _export(Warehouse(spark, data_dir), "app", "whole", out_dir, day, policy)


def export_pc_incr(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export one day's browser tags, merged per user and encoded in base 62, with a 30-day TTL."""
    return _export(Warehouse(spark, data_dir), "pc", "incr", out_dir, day, policy)


def export_pc_whole(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export the browser snapshot: one record per user and update day, expiring 30 days later."""
    return _export(Warehouse(spark, data_dir), "pc", "whole", out_dir, day, policy)


def export_pc_whole_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export only the latest record per browser, so the result is independent of load order."""
    data = Warehouse(spark, data_dir)
    latest_df = records.with_load_commands(
        get_latest_pc_records(data, day, policy), policy
    )
    output_df = latest_df.selectExpr(
        "store_key AS uid", "updtime", "kv", "partition_id"
    )
    return publish_shards(
        output_df, data.output(out_dir, "pc_whole_latest"), policy.whole_writers
    )


def export_app_capped(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    cap: int | None = None,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export the app snapshot, limited to the ``cap`` most recently updated devices per shard.

    The cap defaults to the policy's ``shard_capacity``. A report next to the output lists the
    number of devices dropped from each shard.
    """
    capacity = policy.shard_capacity if cap is None else cap
    return _export_capped(
        Warehouse(spark, data_dir), out_dir, day, lambda _: capacity, policy
    )


def export_app_trial_cap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    cap_divisor: int = 12,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run a trial of ``export_app_capped`` with a cap of total devices / ``cap_divisor``, rounded up."""
    data = Warehouse(spark, data_dir)
    return _export_capped(
        data, out_dir, day, lambda device_count: -(-device_count // cap_divisor), policy
    )


def serving_delta(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    earlier_day: str = PREVIOUS_SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export only the browsers that were added, changed or removed between two snapshots.

    A record has changed if its tags or its update day differ; a lower remaining TTL alone does
    not count as a change. Removed browsers get a delete command.
    """
    data = Warehouse(spark, data_dir)
    previous_df = get_latest_pc_records(data, earlier_day, policy).selectExpr(
        "store_key", "updtime AS old_updtime", "store_value AS old_value"
    )
    joined_df = get_latest_pc_records(data, day, policy).join(
        previous_df, "store_key", "full"
    )
    change_type = (
        when(isnull("old_value"), "added")
        .when(isnull("store_value"), "removed")
        .when(expr("updtime <> old_updtime OR store_value <> old_value"), "changed")
    )
    delta_df = records.with_load_commands(joined_df, policy).select(
        col("store_key").alias("uid"),
        change_type.alias("outcome"),
        coalesce("kv", delete_command(col("store_key"))).alias("kv"),
        "partition_id",
    )
    out = data.output(out_dir, "pc_delta")
    return publish_shards(delta_df.dropna(subset="outcome"), out, policy.incr_writers)


def _export(
    data: Warehouse,
    channel: str,
    mode: str,
    out_dir: str | None,
    day: str,
    policy: ServingPolicy,
) -> DataFrame:
    out = data.output(out_dir, f"{channel}_{mode}")
    records_df = export_records(data, channel, mode, day, policy).select(
        *records.RECORD_COLUMNS
    )
    commands = records.with_load_commands(materialize(records_df), policy).select(
        "kv", "partition_id"
    )
    write_shards(commands, out, policy.writers(mode))
    return commands


def _export_capped(
    data: Warehouse,
    out_dir: str | None,
    day: str,
    compute_cap: Callable[[int], int],
    policy: ServingPolicy,
) -> DataFrame:
    out = data.output(out_dir, "app_capped")
    servable_df = records.filter_servable_app_rows(
        data.tags("app_tags_whole", Days.only(day)), day, policy
    )
    candidates = records.with_load_commands(
        records.build_app_rows(servable_df, policy), policy
    )
    latest_df = records.latest_per_key(
        candidates.select("store_key", "partition_id", "updtime", "kv"), "updtime", "kv"
    )
    ranked_df = rank_within_groups(
        latest_df, ["partition_id"], [desc("updtime"), "store_key"]
    )
    device_counts = dict(ranked_df.groupBy("partition_id").count().collect())
    cap = compute_cap(sum(device_counts.values()))
    dropped_counts = {
        shard: max(device_counts.get(shard, 0) - cap, 0)
        for shard in range(policy.shards)
    }
    capped_df = ranked_df.filter(col("place") <= cap)
    write_shards(capped_df, out, policy.whole_writers)
    write_report({"cap": cap, "lost_devices": dropped_counts}, out)
    return capped_df.selectExpr(
        "store_key AS zuid", "partition_id", "place", "updtime", "kv"
    )
