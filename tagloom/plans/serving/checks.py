"""Data quality checks for exports: rejected rows, read-back validation and key conflicts."""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    equal_null,
    exists,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    transform,
    when,
)

from tagloom.folders import Folder
from tagloom.functions.numbers import from_base62
from tagloom.functions.wire import shard_of
from tagloom.operators import records
from tagloom.operators.records import DEFAULT_POLICY, RECORD_COLUMNS, ServingPolicy
from tagloom.plans.serving.exports import (
    CHANNELS,
    MODES,
    export_pc_whole,
    export_records,
)
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import SNAPSHOT_DAY
from tagloom.sinks.tables import write_quarantine, write_table
from tagloom.sources.days import Days
from tagloom.sources.shards import read_shards
from tagloom.workspace import materialize


def export_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the input rows of the four exports by outcome: accepted, or the first failed check.

    The checks are, in order, ``bad_key``, ``no_tags``, ``stale`` and ``credit``. Rejected rows
    are written with their outcome, partitioned by table name.
    """
    data = Warehouse(spark, data_dir)
    tables = [
        _with_outcome(data, *export, day, policy) for export in product(CHANNELS, MODES)
    ]
    outcomes_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    rejected_df = outcomes_df.filter("outcome <> 'accepted'")
    write_table(rejected_df, data.output(out_dir, "rejects"), ["table_name"])
    return outcomes_df.groupBy("table_name", "outcome").agg(
        count("*").alias("input_rows"),
        countDistinct("store_key").alias("distinct_keys"),
    )


def validate_export_records(
    export_folder: Folder, policy: ServingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Read a browser export's records with their ``file`` and first error (``fault``), if any.

    A valid record is a correctly framed four-part ``setex`` command with a positive TTL, is in
    its key's shard and contains only base 62 codes, which are decoded into ``tag_ids``.
    """
    codes = split(get("pieces", 3), ",")
    decoded_df = read_shards(export_folder).withColumns(
        {
            "uid": get("pieces", 1),
            "ttl_seconds": get("pieces", 2).try_cast("bigint"),
            "tag_ids": transform(codes, lambda code: from_base62(code)),
        }
    )
    validation_error = (
        when(isnotnull("fault"), col("fault"))
        .when(size("pieces") != 4, "piece_count")
        .when(get("pieces", 0) != "setex", "command")
        .when(expr("coalesce(ttl_seconds, 0) <= 0"), "lifetime")
        .when(~equal_null("partition_id", shard_of("uid", policy.shards)), "shard")
        .when(exists("tag_ids", isnull), "value")
    )
    return decoded_df.withColumn("fault", validation_error).drop("pieces")


def serving_readback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export the browser snapshot, then validate and decode it using only the written files.

    Returns one row per valid record and tag id. Invalid records are quarantined with their file
    and key, or with their file and position if the framing is corrupt.
    """
    data = Warehouse(spark, data_dir)
    out = data.output(out_dir, "pc_whole")
    export_pc_whole(spark, data_dir, out.path, day, policy)
    readback_df = materialize(validate_export_records(out, policy))
    invalid_df = readback_df.filter("fault IS NOT NULL").select(
        "file", "record_no", "uid", "fault"
    )
    write_quarantine(invalid_df, out)
    return readback_df.filter("fault IS NULL").selectExpr(
        "uid", "ttl_seconds", "explode(tag_ids) AS tag_id", "partition_id"
    )


def serving_key_conflicts(
    spark: SparkSession,
    data_dir: str,
    day: str = SNAPSHOT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Find duplicate keys within each export, whose final value depends on the load order.

    The incremental browser export is skipped: it has one record per user by construction.
    """
    data = Warehouse(spark, data_dir)
    exports = [
        export_records(data, channel, mode, day, policy).select(
            lit(f"export_{channel}_{mode}").alias("export_name"), *RECORD_COLUMNS
        )
        for channel, mode in [("app", "incr"), ("app", "whole"), ("pc", "whole")]
    ]
    grouped_by_key = reduce(DataFrame.unionByName, exports).groupBy(
        "export_name", "store_key"
    )
    return grouped_by_key.agg(
        count("*").alias("records"),
        countDistinct("store_value").alias("distinct_values"),
        F.min("ttl_seconds").alias("min_ttl"),
        F.max("ttl_seconds").alias("max_ttl"),
    ).filter("records > 1")


def _with_outcome(
    data: Warehouse, channel: str, mode: str, day: str, policy: ServingPolicy
) -> DataFrame:
    table_name = f"{channel}_tags_{mode}"
    failures = [
        when(~coalesce(condition, lit(False)), outcome)
        for outcome, condition in _build_row_checks(channel, mode, day, policy).items()
    ]
    return (
        data.tags(table_name, Days.only(day))
        .withColumns({"table_name": lit(table_name), "outcome": coalesce(*failures)})
        .fillna({"outcome": "accepted"})
        .withColumnsRenamed(
            {"zuid": "store_key", "uid": "store_key", "tags": f"{channel}_tags"}
        )
    )


def _build_row_checks(
    channel: str, mode: str, day: str, policy: ServingPolicy
) -> dict[str, Column]:
    if channel == "app":
        checks = {"bad_key": records.is_device(), "no_tags": records.has_app_tags()}
    else:
        checks = {"bad_key": records.is_browser(), "no_tags": records.has_pc_tags()}
    if mode == "whole":
        checks["stale"] = policy.is_fresh(day)
        if channel == "app":
            checks["credit"] = policy.has_served_credit()
    return checks
