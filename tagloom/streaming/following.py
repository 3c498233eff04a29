"""Run a live table's streaming query on the files that arrive in a data folder."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagloom.plans.warehouse import Warehouse
from tagloom.streaming.activity import (
    LiveAudienceActivity,
    LiveCartFollowUp,
    LiveSessions,
)
from tagloom.streaming.exports import LiveBrowserExport
from tagloom.streaming.feeds import BATCH_BYTES
from tagloom.streaming.ingest import LiveActions
from tagloom.streaming.profiles import (
    LiveDailyProfiles,
    LiveIncrement,
    LiveWholeProfile,
)
from tagloom.streaming.traffic import LiveSiteTraffic

# Table name -> (source dataset, factory that builds the live table from its static inputs).
STREAMING_JOBS = {
    "actions": ("action_log", lambda out, warehouse: LiveActions(out)),
    "daily_profiles": (
        "action_log",
        lambda out, warehouse: LiveDailyProfiles(out, warehouse.tagger()),
    ),
    "audience_activity": (
        "action_log",
        lambda out, warehouse: LiveAudienceActivity(out, warehouse.tagger()),
    ),
    "site_traffic": ("action_log", lambda out, warehouse: LiveSiteTraffic(out)),
    "sessions": ("action_log", lambda out, warehouse: LiveSessions(out)),
    "cart_followup": ("action_log", lambda out, warehouse: LiveCartFollowUp(out)),
    "whole_profile": (
        "daily_profiles",
        lambda out, warehouse: LiveWholeProfile(out, warehouse.whole_lines()),
    ),
    "increment": (
        "daily_profiles",
        lambda out, warehouse: LiveIncrement(out, warehouse.whole_lines()),
    ),
    "pc_export": ("pc_tags_incr", lambda out, warehouse: LiveBrowserExport(out)),
}


def follow(
    spark: SparkSession,
    table_name: str,
    data_dir: str,
    out_dir: str,
    trigger_interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start or resume the query for ``table_name`` in ``out_dir``; see ``LiveTable.follow``."""
    warehouse = Warehouse(spark, data_dir)
    dataset, table_factory = STREAMING_JOBS[table_name]
    table = table_factory(warehouse.output(out_dir, table_name), warehouse)
    return table.follow(warehouse, dataset, trigger_interval, batch_bytes)
