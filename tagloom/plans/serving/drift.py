"""Reconcile a dump of the browser stores with their expected state and generate repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from tagloom.functions.text import to_safe_folder_name
from tagloom.functions.wire import delete_command, set_command
from tagloom.operators.lookup import Lookup
from tagloom.operators.records import DEFAULT_POLICY, ServingPolicy
from tagloom.plans.serving.planning import expected_records
from tagloom.plans.serving.sites import MAX_STORES, get_latest_stores
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import (
    LAST_INCREMENT_DAY,
    SECONDS_PER_DAY,
    SNAPSHOT_DAY,
    shift_day,
)
from tagloom.sinks.tables import write_quarantine, write_report
from tagloom.sinks.text import write_shards
from tagloom.workspace import materialize, run_concurrently

_STORE_KEYS = ["serving_site", "partition_id"]
_DRIFT_TYPE_EXPR = f"""CASE WHEN seen IS NULL THEN 'missing'
    WHEN due_value IS NULL THEN 'surplus'
    WHEN NOT array_join(sort_array(array_distinct(split(seen.store_value, ','))), ',') <=> due_value
        THEN 'wrong_value'
    WHEN (seen.ttl_seconds > due_ttl - {SECONDS_PER_DAY}
        AND seen.ttl_seconds < due_ttl + {SECONDS_PER_DAY}) IS NOT TRUE THEN 'wrong_ttl' END"""


def store_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    last_day: str = LAST_INCREMENT_DAY,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Detect drift in each browser store and export the commands that repair it.

    ``store_dump`` is a scan taken the day after ``last_day``; only a key's last occurrence is used.
    A store should contain its shard of ``store_expected_state``, excluding opted-out users. Drift
    is classified as ``missing``, ``surplus``, ``wrong_value`` (compared as a set of codes) or
    ``wrong_ttl`` (off by a day or more). The repair command in ``kv`` deletes or sets the key.

    Repairs are partitioned by site and shard, and counts are reported per store. Dump rows with
    an unlisted store or a null key are quarantined.
    """
    data = Warehouse(spark, data_dir)
    out = data.output(out_dir, "repairs")
    pc_stores = (
        get_latest_stores(data)
        .filter("channel = 'pc'")
        .selectExpr(*_STORE_KEYS, "true AS is_listed")
    )
    store_lookup = Lookup(pc_stores, _STORE_KEYS)
    if store_lookup.figures["rows"] > MAX_STORES:
        raise ValueError(f"more than {MAX_STORES} stores are listed")
    reason = when(isnull("is_listed"), "unlisted_store").when(
        isnull("store_key"), "no_key"
    )
    dump_df = store_lookup.join(data.store_dump(), "left", stored=True).withColumn(
        "reason", reason
    )
    expected_df = store_lookup.join(
        _get_expected_store_records(data, day, last_day, policy), on=["partition_id"]
    )
    comparison_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            _compare_with_dump(expected_df, dump_df.filter("reason IS NULL"))
        ),
        lambda: write_quarantine(
            dump_df.dropna(subset="reason").drop("is_listed"), out
        ),
    )
    repairs = comparison_df.dropna(subset="finding").select(
        *_STORE_KEYS, "store_key", "finding", "kv"
    )
    output_df = repairs.withColumn(
        "serving_site", to_safe_folder_name(col("serving_site"))
    )
    write_shards(output_df, out, policy.incr_writers, ["serving_site"])
    write_report({"stores": _counts(store_lookup.table, comparison_df)}, out)
    return repairs


def _get_expected_store_records(
    data: Warehouse, day: str, last_day: str, policy: ServingPolicy
) -> DataFrame:
    ttl_days_expr = f"datediff(expires_on, DATE '{shift_day(last_day, 1)}')"
    return (
        expected_records(data, day, last_day, policy)
        .join(data.opted_out_users(), "uid", "left_anti")
        .selectExpr(
            "partition_id",
            "uid AS store_key",
            "store_value AS due_value",
            f"{ttl_days_expr} * {SECONDS_PER_DAY}L AS due_ttl",
        )
    )


def _compare_with_dump(expected_df: DataFrame, dump_df: DataFrame) -> DataFrame:
    """Return one comparison row per store and key. Rows without drift keep only data for counting."""
    actual_df = dump_df.groupBy("store_key", *_STORE_KEYS).agg(
        F.max(struct("line_no", "store_value", "ttl_seconds")).alias("seen")
    )
    key = col("store_key")
    repair_command = coalesce(
        set_command(key, col("due_ttl"), col("due_value")), delete_command(key)
    )
    return (
        expected_df.join(actual_df, ["store_key", *_STORE_KEYS], "full")
        .withColumn("finding", expr(_DRIFT_TYPE_EXPR))
        .withColumn("store_key", when(isnotnull("finding"), key))
        .select(
            *_STORE_KEYS,
            "store_key",
            "finding",
            repair_command.alias("kv"),
            isnotnull("due_value").alias("is_expected"),
            isnotnull("seen").alias("is_dumped"),
        )
    )


def _counts(stores: DataFrame, comparison_df: DataFrame) -> list[dict]:
    drift_types = ("missing", "surplus", "wrong_value", "wrong_ttl")
    counts_df = comparison_df.groupBy(*_STORE_KEYS).agg(
        count_if("is_expected").alias("expected_keys"),
        count_if("is_dumped").alias("dumped_keys"),
        *[
            count_if(col("finding") == drift_type).alias(drift_type)
            for drift_type in drift_types
        ],
    )
    all_store_counts = (
        stores.select(*_STORE_KEYS).join(counts_df, _STORE_KEYS, "left").fillna(0)
    )
    return [row.asDict() for row in sorted(all_store_counts.collect())]
