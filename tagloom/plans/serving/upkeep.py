"""Store maintenance commands outside the daily exports: opt-out deletions and resharding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagloom.functions.wire import delete_command, shard_of
from tagloom.operators.records import DEFAULT_POLICY, ServingPolicy
from tagloom.plans.serving.exports import (
    CHANNELS,
    publish_shards,
    build_snapshot_commands,
)
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import SNAPSHOT_DAY
from tagloom.sinks.text import write_shards
from tagloom.workspace import materialize


def export_opt_outs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export a delete command for every browser that opted out of tracking.

    Deleting a user from the tables is not enough, because the stores would keep serving the
    record until it expires.
    """
    warehouse = Warehouse(spark, data_dir)
    deletions = warehouse.opted_out_users().withColumns(
        {
            "kv": delete_command(col("uid")),
            "partition_id": shard_of("uid", policy.shards),
        }
    )
    return publish_shards(
        deletions, warehouse.output(out_dir, "pc_opt_outs"), policy.incr_writers
    )


def reshard_moves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    new_shards: int = 16,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export the commands that reshard the snapshots' keys across ``new_shards`` stores.

    The ``load`` step writes each migrating record to its new store. The ``cleanup`` step, to be
    run after readers have cut over, deletes the key from its old store. Keys whose shard is
    unchanged get no command. Shards are written to ``<out>/<step>/<channel>``.
    """
    warehouse = Warehouse(spark, data_dir)
    out = warehouse.output(out_dir, "reshard_moves")
    shard_assignments = build_snapshot_commands(warehouse, day, policy).select(
        "channel",
        "store_key",
        "kv",
        "partition_id",
        shard_of("store_key", new_shards).alias("to"),
    )
    records_to_move = materialize(
        shard_assignments.filter(col("partition_id") != col("to"))
    )
    delete_expr = delete_command(col("store_key")).alias("kv")
    steps = {
        "load": records_to_move.select(
            "channel", "kv", col("to").alias("partition_id")
        ),
        "cleanup": records_to_move.select(
            "channel", delete_expr, "partition_id"
        ).distinct(),
    }
    for step, commands in steps.items():
        for channel in CHANNELS:
            channel_commands = commands.filter(col("channel") == channel)
            write_shards(channel_commands, out / step / channel, policy.whole_writers)
    load, cleanup = (
        df.select(lit(step).alias("step"), "*") for step, df in steps.items()
    )
    return load.unionByName(cleanup)
