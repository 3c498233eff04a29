"""Streaming ingestion of log files into a typed actions table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tagloom.folders import Folder
from tagloom.operators.actions import select_accepted, parse_log, select_rejected
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.keyed_table import ByDay, KeyedTable
from tagloom.sources.lines import rebalance_lines
from tagloom.streaming.live_table import LiveTable, batch_progress, is_batch_committed
from tagloom.workspace import materialize, run_concurrently

_COLUMNS = ("uid", "sid", "url", "action_type", "server_time", "event_day")


class LiveActions(LiveTable):
    """Deduplicated actions, partitioned by ``event_day``.

    Duplicate lines have the same event day and hash, so a batch is checked only against the pages
    in its own day partitions that could contain its hashes.
    """

    def __init__(self, out: Folder):
        super().__init__(out)
        by_day = ByDay("event_day", "event_day")
        self._table = KeyedTable(out, ["line_hash"], by_day, inserts_only=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(
            parse_log(rebalance_lines(batch), ["fingerprint", *_COLUMNS])
        )
        run_concurrently(
            self.spark,
            lambda: self._add_new(select_accepted(parsed), batch_id),
            lambda: self.quarantine(select_rejected(parsed), batch_id),
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _add_new(self, actions: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._table, batch_id):
            return
        incoming = actions.select(
            lower(F.hex("fingerprint")).alias("line_hash"), *_COLUMNS
        )
        new_actions = incoming.distinct()
        if self._table.exists:
            stored = self._table.read(
                incoming.select("line_hash", "event_day").distinct()
            )
            new_actions = new_actions.join(stored, "line_hash", "left_anti")
        self._table.upsert(new_actions, batch_progress(batch_id))


def stream_log_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the log into a typed table, deduplicating redelivered actions.

    ``line_hash`` is the SHA-256 of the line. Duplicates are dropped no matter how late they arrive,
    and lines that are not valid actions are quarantined.
    """
    warehouse = Warehouse(spark, data_dir)
    return LiveActions(warehouse.output(out_dir, "actions")).replay(
        warehouse, "action_log"
    )
