"""Streaming user activity: hourly audience counts, sessions and cart follow-up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from tagloom.folders import Folder
from tagloom.operators.actions import (
    CART_ADDITION,
    ORDER,
    parse_actions,
    filter_timeline_actions,
)
from tagloom.operators.tagging import Tagger
from tagloom.operators.timeline import (
    SESSION_GAP_SECONDS,
    session_slot,
    with_nearest,
    with_session_start,
)
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.keyed_table import TOMBSTONE_COLUMN, ByDay, KeyedTable
from tagloom.sources.days import Days
from tagloom.sources.lines import rebalance_lines
from tagloom.streaming.live_table import LiveTable, batch_progress, is_batch_committed
from tagloom.workspace import materialize, materialize_with_metrics

FOLLOW_UP_SECONDS = 3600

_VISITOR_KEYS = ["uid", "sid"]


class LiveAudienceActivity(LiveTable):
    """Item counts and exact distinct user counts per clock hour and rule ID, from a log stream.

    Alongside ``counts``, the ``seen`` table tracks the users already counted for each hour.
    """

    def __init__(self, out: Folder, tagger: Tagger):
        super().__init__(out)
        self._tagger = tagger
        by_day = ByDay.of_seconds("hour_start")
        count_keys = ["hour_start", "rule_id"]
        self._counts = KeyedTable(out / "counts", count_keys, by_day, ["hour_start"])
        self._seen = KeyedTable(
            out / "seen",
            [*count_keys, "uid"],
            by_day,
            ["hour_start"],
            inserts_only=True,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._seen, batch_id):
            return
        actions = parse_actions(
            rebalance_lines(batch), ["uid", "event_time", "page", "title"]
        )
        hourly = actions.selectExpr("*", "event_time - event_time % 3600 AS hour_start")
        items = self._tagger.items(hourly.dropna(subset="event_time"))
        user_counts = items.groupBy(*self._seen.keys).agg(count("*").alias("items"))
        user_counts = self._with_novelty(materialize(user_counts))
        # Commit the counts first: they depend on the state of the seen table before this batch.
        if not is_batch_committed(self._counts, batch_id):
            deltas = user_counts.selectExpr(
                *self._counts.keys, "items", "bigint(is_new) AS users"
            )
            affected_keys = user_counts.select(*self._counts.keys).distinct()
            self._counts.merge(
                deltas, self._added_up, batch_progress(batch_id), affected_keys
            )
        self._seen.upsert(
            user_counts.filter("is_new").select(*self._seen.keys),
            batch_progress(batch_id),
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def _with_novelty(self, user_counts: DataFrame) -> DataFrame:
        if not self._seen.exists:
            return user_counts.selectExpr("*", "uid <> '' AS is_new")
        seen = self._seen.read(user_counts).withColumn("was_seen", lit(True))
        joined = user_counts.join(seen, self._seen.keys, "left")
        return materialize(
            joined.selectExpr("*", "uid <> '' AND was_seen IS NULL AS is_new")
        )

    def _added_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._counts.keys).agg(
            F.sum("items").alias("items"), F.sum("users").alias("users")
        )


class LiveSessions(LiveTable):
    """Sessions per user and site, from a log stream.

    Sessions are keyed by end time, so a batch can prune day partitions whose sessions ended too
    early to merge with its events.
    """

    def __init__(self, out: Folder, gap_seconds: int = SESSION_GAP_SECONDS):
        super().__init__(out)
        self._gap = gap_seconds
        self._table = KeyedTable(
            out,
            ["end_time", *_VISITOR_KEYS],
            ByDay.of_seconds("end_time"),
            sought=_VISITOR_KEYS,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._table, batch_id):
            return
        actions = filter_timeline_actions(
            parse_actions(rebalance_lines(batch), [*_VISITOR_KEYS, "event_time"])
        )
        spans = actions.groupBy(*_VISITOR_KEYS, session_slot(self._gap)).agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("actions"),
            lit(False).alias("is_stored"),
        )
        if self._table.exists:
            spans, days = _materialize_with_days(
                spans.drop("slot"), "start_time", self._gap
            )
            stored = self._table.read(
                spans.select(*_VISITOR_KEYS).distinct(), Days(days.first)
            )
            spans = spans.unionByName(stored.withColumn("is_stored", lit(True)))
        self._table.upsert(self._changes(spans), batch_progress(batch_id))

    def read(self) -> DataFrame:
        return self._table.read()

    def _changes(self, spans: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for the stored sessions they replace."""
        sessions = (
            with_session_start(spans, _VISITOR_KEYS, self._gap)
            .groupBy(*_VISITOR_KEYS, "session_start")
            .agg(
                F.max("end_time").alias("last_time"),
                F.sum("actions").alias("actions"),
                expr("collect_set(end_time) FILTER (WHERE is_stored) AS stored_ends"),
                bool_and("is_stored").alias("is_unchanged"),
            )
        )
        end_times = explode(array_union("stored_ends", array("last_time")))
        return (
            sessions.filter("NOT is_unchanged")
            .withColumn("end_time", end_times)
            .selectExpr(
                *_VISITOR_KEYS,
                "session_start AS start_time",
                "end_time",
                "actions",
                f"end_time <> last_time AS {TOMBSTONE_COLUMN}",
            )
        )


class LiveCartFollowUp(LiveTable):
    """Cart additions and the first order that follows each, from a log stream.

    The table also stores orders, because an order may arrive before its cart addition.
    """

    def __init__(self, out: Folder, within_seconds: int = FOLLOW_UP_SECONDS):
        super().__init__(out)
        self._reach = within_seconds
        self._table = KeyedTable(
            out,
            ["event_time", *_VISITOR_KEYS],
            ByDay.of_seconds("event_time"),
            sought=_VISITOR_KEYS,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._table, batch_id):
            return
        actions = filter_timeline_actions(
            parse_actions(
                rebalance_lines(batch), [*_VISITOR_KEYS, "event_time", "action_type"]
            )
        )
        events = actions.filter(
            col("action_type").isin(CART_ADDITION, ORDER)
        ).selectExpr(
            *self._table.keys,
            f"action_type = {CART_ADDITION} AS carted",
            f"action_type = {ORDER} AS ordered",
            "bigint(NULL) AS order_time",
            "true AS arrived",
        )
        if self._table.exists:
            events, days = _materialize_with_days(events, "event_time", self._reach)
            stored = self._table.read(events.select(*_VISITOR_KEYS).distinct(), days)
            events = events.unionByName(stored.withColumn("arrived", lit(False)))
        self._table.upsert(self._changes(events), batch_progress(batch_id))

    def read(self) -> DataFrame:
        cart_additions = self._table.read().filter("carted")
        return cart_additions.selectExpr(
            *_VISITOR_KEYS, "event_time AS cart_time", "order_time"
        )

    def _changes(self, events: DataFrame) -> DataFrame:
        """Return incoming events, plus stored cart additions that match a new or earlier order."""
        merged = events.groupBy(*self._table.keys).agg(
            *[bool_or(flag).alias(flag) for flag in ("carted", "ordered", "arrived")],
            F.min("order_time").alias("stored_order"),
        )
        return (
            with_nearest(merged, _VISITOR_KEYS, when(col("ordered"), True), self._reach)
            .selectExpr(
                "*", "if(carted, least(stored_order, nearest.time), NULL) AS order_time"
            )
            .filter("arrived OR NOT (order_time <=> stored_order)")
            .select(*self._table.keys, "carted", "ordered", "order_time")
        )


def stream_audience_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each audience's items and users per UTC hour. Late events update their own hour."""
    warehouse = Warehouse(spark, data_dir)
    table = LiveAudienceActivity(
        warehouse.output(out_dir, "audience_activity"), warehouse.tagger()
    )
    return table.replay(warehouse, "action_log")


def stream_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the log stream by user and site. A late event may merge two sessions."""
    warehouse = Warehouse(spark, data_dir)
    return LiveSessions(warehouse.output(out_dir, "sessions")).replay(
        warehouse, "action_log"
    )


def stream_cart_followup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match cart additions to the first order within an hour, to retarget abandoned carts."""
    warehouse = Warehouse(spark, data_dir)
    return LiveCartFollowUp(warehouse.output(out_dir, "cart_followup")).replay(
        warehouse, "action_log"
    )


def _materialize_with_days(
    df: DataFrame, time_col: str, margin: int
) -> tuple[DataFrame, Days]:
    """Return ``df`` materialized, and the day range it spans, padded by ``margin`` seconds."""
    first_day, last_day = (
        expr(ByDay.of_seconds(bound).day).cast("string")
        for bound in (f"(min({time_col}) - {margin})", f"(max({time_col}) + {margin})")
    )
    materialized, day_bounds = materialize_with_metrics(
        df, first=first_day, last=last_day
    )
    return materialized, Days(**day_bounds)
