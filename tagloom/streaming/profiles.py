"""Streaming jobs that maintain the daily profiles, the whole profile and the increment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagloom.folders import Folder
from tagloom.operators import profile_text
from tagloom.operators.actions import parse_log
from tagloom.operators.increments import (
    filter_known_user_lines,
    build_known_user_lookup,
    with_uid,
)
from tagloom.operators.profiles import merge_profiles, sum_entries
from tagloom.operators.tagging import Tagger, extract_rejects, count_items, drop_rejects
from tagloom.plans.profiles.gathering import partition_lines_by_user
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.batch_table import BatchTable
from tagloom.sinks.keyed_table import Bucketing, ByDay, KeyedTable
from tagloom.sources.lines import rebalance_lines
from tagloom.streaming.live_table import LiveTable, batch_progress, is_batch_committed
from tagloom.workspace import materialize, run_concurrently

_USER_DAY_KEYS = ["uid", "day_id"]


class LiveDailyProfiles(LiveTable):
    """Daily profile entries, aggregated from a log stream."""

    def __init__(self, out: Folder, tagger: Tagger):
        super().__init__(out)
        self._tagger = tagger
        by_day = ByDay("day_id", "day_id")
        self._table = KeyedTable(
            out, ["day_id", "uid", "rule_id"], by_day, sought=["uid"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_log(rebalance_lines(batch), ["uid", "sid", "page", "title"])
        item_counts = materialize(
            count_items(
                self._tagger.items_and_rejects(parsed), [*_USER_DAY_KEYS, "rejected"]
            )
        )
        run_concurrently(
            self.spark,
            lambda: self._add(drop_rejects(item_counts), batch_id),
            lambda: self.quarantine(extract_rejects(item_counts), batch_id),
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*self._table.keys, "weight", "advs")

    def _add(self, entries: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self._table, batch_id):
            self._table.merge(
                entries,
                partial(sum_entries, keys=_USER_DAY_KEYS),
                batch_progress(batch_id),
                among=entries.select(*self._table.keys),
            )


class LiveWholeProfile(LiveTable):
    """The whole (cumulative) profile, seeded from ``whole_lines`` and updated from daily lines."""

    def __init__(self, out: Folder, whole_lines: DataFrame):
        super().__init__(out)
        # Each merge task holds two sorts at once, so size each bucket at half a partition.
        self._table = KeyedTable(
            out, ["uid"], bucketing=Bucketing("uid", per_partition=2)
        )
        if not self._table.exists:
            # Quarantine first: once the table exists, a restart would skip this step.
            self.quarantine(
                profile_text.get_invalid_lines(rebalance_lines(whole_lines)), "start"
            )
            self._merge(whole_lines, daily_lines=0, progress={})

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = rebalance_lines(batch)
        steps = [
            lambda: self.quarantine(profile_text.get_invalid_lines(lines), batch_id)
        ]
        if not is_batch_committed(self._table, batch_id):
            steps.append(
                lambda: self._merge(
                    batch, daily_lines=1, progress=batch_progress(batch_id)
                )
            )
        run_concurrently(self.spark, *steps)

    def read(self) -> DataFrame:
        return profile_text.to_fields(self._table.read())

    def _merge(self, lines: DataFrame, daily_lines: int, progress: dict) -> None:
        line_count = lit(daily_lines).cast("bigint").alias("daily_lines")
        combine = partial(merge_profiles, tally="daily_lines")

        def parse(df: DataFrame) -> DataFrame:
            return profile_text.parse_valid_profiles(df).select(
                "uid", "ids", "entries", line_count
            )

        self._table.merge(
            partition_lines_by_user(
                lines, self._table.tasks_for(lines), parse, combine
            ),
            combine,
            progress,
            among=with_uid(lines).select("uid"),
        )


class LiveIncrement(LiveTable):
    """Incoming daily profile lines for the users in ``whole_lines``, partitioned by day."""

    needs_line_numbers = True

    def __init__(self, out: Folder, whole_lines: DataFrame):
        super().__init__(out)
        self._users = build_known_user_lookup(whole_lines)
        schema = "line_no bigint, day_id string, uid string, line string"
        self._table = BatchTable(out, schema, "day_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.append(filter_known_user_lines(batch, self._users), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


def stream_daily_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update daily profile entries incrementally from the log stream instead of nightly."""
    warehouse = Warehouse(spark, data_dir)
    table = LiveDailyProfiles(
        warehouse.output(out_dir, "daily_entries"), warehouse.tagger()
    )
    return table.replay(warehouse, "action_log")


def stream_whole_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge daily profile files into the whole profile as they arrive.

    ``daily_lines`` counts the valid daily lines merged into a user's profile.
    """
    warehouse = Warehouse(spark, data_dir)
    table = LiveWholeProfile(
        warehouse.output(out_dir, "whole_profile"), warehouse.whole_lines()
    )
    return table.replay(warehouse, "daily_profiles")


def stream_incr_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append known users' daily profile lines to the increment exactly once, as they arrive."""
    warehouse = Warehouse(spark, data_dir)
    table = LiveIncrement(
        warehouse.output(out_dir, "increment"), warehouse.whole_lines()
    )
    return table.replay(warehouse, "daily_profiles")
