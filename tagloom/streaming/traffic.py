"""Streaming traffic metrics per advertiser, for early detection of inactive or broken trackers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tagloom.folders import Folder
from tagloom.operators.actions import ORDER, parse_actions
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.keyed_table import ByDay, KeyedTable
from tagloom.streaming.live_table import LiveTable


class LiveSiteTraffic(LiveTable):
    """Running totals per arrival day and advertiser, from a stream of log lines.

    State size does not grow with the number of users, so the counters are kept in Spark's state
    store. Each micro-batch holds the new totals for changed rows, so the upsert is idempotent.
    """

    def __init__(self, out: Folder):
        super().__init__(out)
        self._table = KeyedTable(out, ["day_id", "sid"], ByDay("day_id", "day_id"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        actions_df = parse_actions(
            stream_df, ["day_id", "sid", "uid", "action_type", "event_time"]
        )
        return actions_df.groupBy(*self._table.keys).agg(
            count("*").alias("actions"),
            count_if(col("action_type") == ORDER).alias("orders"),
            expr("count_if(uid = '') AS anonymous"),
            F.max("event_time").alias("last_time"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._table.read()


def stream_site_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track actions, orders, anonymous actions and latest time per advertiser and arrival day."""
    warehouse = Warehouse(spark, data_dir)
    return LiveSiteTraffic(warehouse.output(out_dir, "site_traffic")).replay(
        warehouse, "action_log"
    )
