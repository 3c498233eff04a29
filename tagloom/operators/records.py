"""Build key-value store records from the tag tables.

A record is a row of ``store_key``, ``ttl_seconds`` and ``store_value``. Snapshots also include each
row's ``updtime``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    datediff,
    exists,
    explode,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
)

from tagloom.functions.columns import cache_column, evaluate_once
from tagloom.functions.numbers import parse_tag_id, to_base62
from tagloom.functions.wire import set_command, shard_of
from tagloom.settings import SECONDS_PER_DAY, parse_day

RECORD_COLUMNS = ("store_key", "ttl_seconds", "store_value")
DEVICE_ID_LENGTH = 32


@dataclass(frozen=True)
class ServingPolicy:
    """Sharding, eligibility and TTL settings for the key-value stores."""

    shards: int = 10
    shard_capacity: int = 70_000_000
    app_lifetime_days: int = 45
    pc_lifetime_days: int = 30
    # A snapshot row is served for this many days after its last update.
    fresh_days: int = 30
    # A device is served if its credit is below the first threshold or above the second.
    credit_below: int = 50
    credit_above: int = 97
    # Maximum number of files, and therefore writer tasks, per export shard.
    incr_writers: int = 10
    whole_writers: int = 100

    def writers(self, mode: str) -> int:
        return self.whole_writers if mode == "whole" else self.incr_writers

    def is_fresh(self, day: str) -> Column:
        return col("updtime") > lit(parse_day(day) - timedelta(days=self.fresh_days))

    def has_served_credit(self) -> Column:
        return (col("credit") < self.credit_below) | (col("credit") > self.credit_above)


DEFAULT_POLICY = ServingPolicy()


def is_device() -> Column:
    return length("zuid") == DEVICE_ID_LENGTH


def is_browser() -> Column:
    return col("uid") != ""


def has_app_tags() -> Column:
    return size("tags") > 0


def has_pc_tags() -> Column:
    return exists(split("tags", ","), lambda token: isnotnull(parse_tag_id(token)))


def build_app_rows(app_tags: DataFrame, policy: ServingPolicy) -> DataFrame:
    """Add record columns to valid app rows. The value is the tags, comma-joined in input order."""
    return app_tags.filter(is_device() & has_app_tags()).withColumns(
        {
            "store_key": col("zuid"),
            "ttl_seconds": _days_to_seconds(lit(policy.app_lifetime_days)),
            "store_value": concat_ws(",", "tags"),
        }
    )


def filter_servable_app_rows(
    snapshot: DataFrame, day: str, policy: ServingPolicy
) -> DataFrame:
    """Return the app snapshot rows that meet the policy's freshness and credit rules."""
    return snapshot.filter(policy.is_fresh(day) & policy.has_served_credit())


def build_app_records(app_tags: DataFrame, policy: ServingPolicy) -> DataFrame:
    """Build one record per device and distinct value."""
    return build_app_rows(app_tags, policy).select(*RECORD_COLUMNS).distinct()


def explode_tag_ids(df: DataFrame, tokens: Column) -> DataFrame:
    """Explode the ``tokens`` array to one row per valid ``tag_id``."""
    return (
        df.withColumn("piece", explode(tokens))
        .withColumn("tag_id", evaluate_once(parse_tag_id(col("piece"))))
        .filter("tag_id IS NOT NULL")
        .drop("piece", "tags")
    )


def pc_tag_ids(pc_tags: DataFrame) -> DataFrame:
    """Explode comma-separated tags to one row per tag id, skipping rows without a browser uid."""
    return explode_tag_ids(pc_tags.filter(is_browser()), split("tags", ","))


def aggregate_codes(code: Column | str) -> Column:
    """Aggregate base62 codes into a browser's value: deduplicated, sorted as text, comma-joined."""
    return array_join(sort_array(collect_set(code)), ",")


def build_pc_incr_records(
    pc_tags: DataFrame, policy: ServingPolicy, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one full-TTL record per browser and ``group_cols`` from the union of their tags."""
    ttl_seconds = _days_to_seconds(lit(policy.pc_lifetime_days))
    return _aggregate_pc_values(pc_tags, group_cols).withColumn(
        "ttl_seconds", ttl_seconds
    )


def filter_servable_pc_rows(
    snapshot: DataFrame, day: str, policy: ServingPolicy
) -> DataFrame:
    """Return the browser snapshot rows that meet the policy's freshness rule."""
    return snapshot.filter(policy.is_fresh(day))


def build_pc_whole_records(
    servable: DataFrame, day: str, policy: ServingPolicy
) -> DataFrame:
    """Build one record per browser and ``updtime``, expiring at the end of its freshness window."""
    ttl_days = policy.fresh_days - datediff(lit(parse_day(day)), "updtime")
    return _aggregate_pc_values(servable, ["updtime"]).withColumn(
        "ttl_seconds", _days_to_seconds(ttl_days)
    )


def latest_per_key(records: DataFrame, *order_cols: str) -> DataFrame:
    """Return the record with the greatest ``order_cols`` values for each ``store_key``."""
    other_cols = [
        name for name in records.columns if name not in ("store_key", *order_cols)
    ]
    latest = records.groupBy("store_key").agg(
        F.max(struct(*order_cols, *other_cols)).alias("latest")
    )
    return latest.select("store_key", "latest.*")


def with_load_commands(records: DataFrame, policy: ServingPolicy) -> DataFrame:
    """Add each record's load command as ``kv`` and its shard as ``partition_id``."""
    kv = set_command(*map(col, RECORD_COLUMNS))
    return records.withColumns(
        {"kv": kv, "partition_id": shard_of("store_key", policy.shards)}
    )


def _aggregate_pc_values(pc_tags: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    encoded = pc_tag_ids(pc_tags).select(
        col("uid").alias("store_key"), *group_cols, _encode_tag_id().alias("code")
    )
    return encoded.groupBy("store_key", *group_cols).agg(
        aggregate_codes("code").alias("store_value")
    )


@cache_column
def _encode_tag_id() -> Column:
    return to_base62("tag_id")


def _days_to_seconds(days: Column) -> Column:
    return days.cast("bigint") * SECONDS_PER_DAY
