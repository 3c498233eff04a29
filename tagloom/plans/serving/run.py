"""Daily export job: writes both channels for each mode and reports per-shard statistics."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, explode, lit, octet_length

from tagloom.folders import Folder
from tagloom.operators.records import (
    DEFAULT_POLICY,
    RECORD_COLUMNS,
    ServingPolicy,
    with_load_commands,
)
from tagloom.plans.serving.exports import CHANNELS, MODES, export_records
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import SNAPSHOT_DAY, parse_day
from tagloom.sinks.text import write_shards
from tagloom.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


class Export(NamedTuple):
    """An export's folder and the exact records written, labelled with ``mode`` and ``channel``."""

    folder: Folder
    records: DataFrame


def validate_modes(modes: str | Sequence[str]) -> list[str]:
    """Lowercase and deduplicate modes; raise ValueError if none is given or any is unknown."""
    requested = [modes] if isinstance(modes, str) else modes
    normalized = list(dict.fromkeys(mode.lower() for mode in requested))
    if not normalized or not set(normalized) <= set(MODES):
        raise ValueError(f"expected modes out of {MODES}, got {modes!r}")
    return normalized


def write_exports(
    data: Warehouse,
    out: Folder,
    day: str,
    modes: str | Sequence[str],
    policy: ServingPolicy,
) -> list[Export]:
    """Write ``<out>/<mode>/<channel>`` sequentially for each mode and channel.

    The day and modes are validated and all records are materialized before anything is written.
    Any failure aborts the run. An export is published, with its ``_SUCCESS`` marker, only after
    all its shards are written.
    """

    def prepare_export(mode: str, channel: str) -> Export:
        records = export_records(data, channel, mode, day, policy).select(
            *RECORD_COLUMNS
        )
        labels = {"mode": lit(mode), "channel": lit(channel)}
        commands = with_load_commands(materialize(records), policy).withColumns(labels)
        return Export(out / mode / channel, commands)

    parse_day(day)
    mode_channel_pairs = list(product(validate_modes(modes), CHANNELS))
    exports = run_concurrently(
        data.spark, *[partial(prepare_export, *pair) for pair in mode_channel_pairs]
    )
    for (mode, _), export in zip(mode_channel_pairs, exports, strict=True):
        write_shards(export.records, export.folder, policy.writers(mode))
        log.info("exported %s for %s", export.folder.path, day)
    return exports


def export_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    modes: str | Sequence[str] = MODES,
    policy: ServingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the app and browser exports for a day and return statistics for every shard.

    ``bytes`` is a shard's uncompressed size. ``over_capacity`` flags shards whose record count
    exceeds the store capacity; no records are dropped.
    """
    data = Warehouse(spark, data_dir)
    exports = write_exports(data, data.output(out_dir, "exports"), day, modes, policy)
    shard_columns = ["mode", "channel", "partition_id"]
    shard_stats = (
        reduce(DataFrame.unionByName, [export.records for export in exports])
        .groupBy(*shard_columns)
        .agg(
            count("*").alias("records"),
            countDistinct("store_key").alias("store_keys"),
            F.sum(octet_length("kv") + 1).alias("bytes"),
        )
    )
    all_shards = (
        spark.range(policy.shards, numPartitions=1)
        .select(col("id").cast("int").alias("partition_id"))
        .withColumn("mode", explode(lit(validate_modes(modes))))
        .withColumn("channel", explode(lit(list(CHANNELS))))
    )
    report = all_shards.join(shard_stats, shard_columns, "left").fillna(0)
    return report.withColumn("over_capacity", col("records") > policy.shard_capacity)
