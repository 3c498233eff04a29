"""Streaming export of browser tag rows as load records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    expr,
    sort_array,
    split,
    when,
)

from tagloom.folders import Folder
from tagloom.operators import records
from tagloom.operators.records import DEFAULT_POLICY, ServingPolicy
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.keyed_table import KeyedTable
from tagloom.sinks.text import write_shards
from tagloom.streaming.live_table import LiveTable, batch_progress, is_batch_committed
from tagloom.workspace import materialize


class LiveBrowserExport(LiveTable):
    """Stores each browser's latest record in ``current`` and each batch's changes in ``shards``."""

    def __init__(self, out: Folder, policy: ServingPolicy = DEFAULT_POLICY):
        super().__init__(out)
        self._policy = policy
        self._table = KeyedTable(out / "current", ["store_key"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._table, batch_id):
            return
        incoming = records.build_pc_incr_records(batch, self._policy, ["day_id"])
        changes = materialize(records.latest_per_key(incoming, "day_id"))
        if self._table.exists:
            changes = materialize(self._beyond_stored(changes))
        # Write the shards first: once the batch is committed, a restart would skip the export.
        shard_dir = self.out / "shards" / f"batch={batch_id}"
        write_shards(
            records.with_load_commands(changes, self._policy),
            shard_dir,
            self._policy.incr_writers,
        )
        self._table.upsert(changes, batch_progress(batch_id))

    def read(self) -> DataFrame:
        current = records.with_load_commands(self._table.read(), self._policy)
        return current.selectExpr("store_key AS uid", "day_id", "kv", "partition_id")

    def _beyond_stored(self, incoming: DataFrame) -> DataFrame:
        """Return records with a new key, a later day, or additional tags for the stored day."""
        stored = self._table.read(among=incoming.select("store_key")).selectExpr(
            "store_key", "day_id AS stored_day", "store_value AS stored_value"
        )
        codes = array_union(split("store_value", ","), split("stored_value", ","))
        merged_value = when(
            expr("day_id = stored_day"), array_join(sort_array(codes), ",")
        )
        return (
            incoming.join(stored, "store_key", "left")
            .filter("stored_day IS NULL OR day_id >= stored_day")
            .withColumn("store_value", merged_value.otherwise(col("store_value")))
            .filter("NOT (day_id <=> stored_day AND store_value <=> stored_value)")
            .select(*incoming.columns)
        )


def stream_export_pc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert incoming browser tag rows to load records, keeping each user's latest day.

    Rows for that day are merged across batches. Rows for older days are ignored, even if they
    arrive last.
    """
    warehouse = Warehouse(spark, data_dir)
    return LiveBrowserExport(warehouse.output(out_dir, "pc_export")).replay(
        warehouse, "pc_tags_incr"
    )
