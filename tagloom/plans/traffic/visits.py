"""Sessionize actions by event time, because the logged session id is often a placeholder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tagloom.operators.actions import ORDER, filter_timeline_actions
from tagloom.operators.lookup import Lookup
from tagloom.operators.timeline import (
    SESSION_GAP_SECONDS,
    session_slot,
    with_session_start,
)
from tagloom.plans.warehouse import Warehouse
from tagloom.workspace import materialize


def visit_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize actions per user and site, splitting on inactivity longer than ``gap_seconds``.

    Redelivered log lines are deduplicated. Sessions are computed over the non-empty time slots
    and then joined back to the actions. This avoids skew: a shared cookie's very long session is
    still aggregated across many tasks.
    """
    columns = ("uid", "sid", "event_time", "action_type", "page", "fingerprint")
    actions = (
        filter_timeline_actions(Warehouse(spark, data_dir).actions(*columns))
        .distinct()
        .drop("fingerprint")
    )
    actions = materialize(actions.select("*", session_slot(gap_seconds)))

    slot_keys = ["uid", "sid", "slot"]
    time_bounds = F.min("event_time").alias("start_time"), F.max("event_time").alias(
        "end_time"
    )
    slots = with_session_start(
        actions.groupBy(*slot_keys).agg(*time_bounds), ["uid", "sid"], gap_seconds
    )

    session_keys = ["uid", "sid", "session_start"]
    page_stats = (
        Lookup(slots.select(*slot_keys, "session_start"), slot_keys)
        .join(actions, stored=True)
        .groupBy(*session_keys, "page")
        .agg(
            *time_bounds,
            count("*").alias("actions"),
            count_if(col("action_type") == ORDER).alias("orders"),
        )
    )
    sessions = page_stats.groupBy(*session_keys).agg(
        F.max("end_time").alias("end_time"),
        F.sum("actions").alias("actions"),
        F.sum("orders").alias("orders"),
        expr("count_if(page <> '') AS pages"),
        expr("min(page) FILTER (WHERE start_time = session_start) AS landing_page"),
    )
    return sessions.withColumnRenamed("session_start", "start_time")
