"""The nightly pipeline, from the raw log to load records for the browser stores."""

import json
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tagloom.folders import Folder
from tagloom.operators import profile_text
from tagloom.operators.lookup import get_shuffle_partitions
from tagloom.operators.profiles import PROFILE_SCHEMA, merge_profile_sets
from tagloom.operators.records import (
    DEFAULT_POLICY,
    ServingPolicy,
    with_load_commands,
    build_pc_incr_records,
)
from tagloom.plans.profiles.daily import run_daily
from tagloom.plans.profiles.stored import (
    SUMMED_MARKER,
    read_profile_sets,
    write_profiles,
)
from tagloom.plans.profiles.whole import merge_fields
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import INCREMENT_FILES, NIGHTLY_DAY, WHOLE_FILES, parse_day
from tagloom.sinks.bucketed import read_bucket_count, read_bucketed, write_bucketed
from tagloom.sinks.publish import staged_overwrite
from tagloom.sinks.tables import write_quarantine, write_table
from tagloom.sinks.text import write_shards
from tagloom.sources.days import Days
from tagloom.sources.lines import rebalance_lines
from tagloom.sources.tables import read_tag_table
from tagloom.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

_DAYS_METADATA_FILE = "_days"


class NightlyPipeline:
    """Run the stages for one ``day``, each publishing ``<out>/<stage>/day_id=<day>``.

    A stage's folder is published only on completion, and later stages read only published folders.
    A restart therefore skips stages whose folder exists. Data passes between stages and runs as
    typed Parquet; text is used only for output.

    The ``state`` is a snapshot of the whole profile, bucketed by uid, with metadata listing its days.
    A run merges its day with the snapshot that has the most days, leaving earlier ones unchanged.
    Each day is counted exactly once regardless of reruns or order, provided runs do not overlap.
    """

    def __init__(
        self,
        data: Warehouse,
        out: Folder,
        day: str,
        policy: ServingPolicy = DEFAULT_POLICY,
    ):
        parse_day(day)
        self.data = data
        self.out = out
        self.day = day
        self.policy = policy
        self.spark = data.spark

    def run(self) -> list[str]:
        """Run the pending stages in order, stopping on failure, and return their names."""
        stages = {
            "today": self.build_daily,
            "increment": self.select_increment,
            "state": self.merge_whole,
            "whole": self.write_whole,
            "user_tags": self.publish_user_tags,
            "records": self.export_records,
        }
        pending = [name for name in stages if not self.folder(name).exists()]
        for name in pending:
            log.info("night of %s: %s", self.day, name)
            stages[name](self.folder(name))
        return pending

    def folder(self, stage: str) -> Folder:
        return self.out / stage / f"day_id={self.day}"

    def build_daily(self, target: Folder) -> None:
        input_paths = map(self.data.path, ("action_log", "private_rules", "group_dict"))
        fields = run_daily(
            self.spark, *input_paths, (self.out / "daily").path, Days.only(self.day)
        )
        write_table(profile_text.from_fields(fields.drop("day_id")), target)

    def select_increment(self, target: Folder) -> None:
        known_uids = _read_state(self._old_state).select("uid")
        increment = self._read_typed(self.folder("today")).join(
            known_uids, "uid", "left_semi"
        )
        stored_increment = write_table(increment, self.folder("today_known"))
        with staged_overwrite(target) as staging:
            write_profiles(
                profile_text.to_fields(stored_increment), staging, INCREMENT_FILES
            )

    def merge_whole(self, target: Folder) -> None:
        old_state = self._old_state
        buckets = read_bucket_count(self._old_state)
        daily_profiles = self._read_typed(self.folder("today")).repartition(
            buckets, "uid"
        )
        merged = merge_profile_sets(_read_state(old_state), daily_profiles)
        _write_state(merged, target, buckets, [*_read_state_days(old_state), self.day])

    def write_whole(self, target: Folder) -> None:
        with staged_overwrite(target) as staging:
            write_profiles(self._whole_fields(), staging, WHOLE_FILES)
            staging.write_note(SUMMED_MARKER)

    def publish_user_tags(self, target: Folder) -> None:
        increment = self._read_typed(self.folder("today_known"))
        write_table(
            increment.select("uid", array_join("ids", ",").alias("tags")), target
        )

    def export_records(self, target: Folder) -> None:
        write_shards(self._records, target, self.policy.incr_writers)

    def summary(self) -> DataFrame:
        """Return each user's new whole profile, with the load record for users in the increment."""
        increment = self._user_tags.selectExpr("uid", "true AS in_increment")
        records = self._records.selectExpr("store_key AS uid", "kv", "partition_id")
        joined = (
            self._whole_fields()
            .join(increment, "uid", "left")
            .join(records, "uid", "left")
        )
        return joined.fillna({"in_increment": False})

    def _read_typed(self, folder: Folder) -> DataFrame:
        return self.spark.read.schema(PROFILE_SCHEMA).parquet(folder.path)

    def _whole_fields(self) -> DataFrame:
        return profile_text.to_fields(self._read_typed(self.folder("state")))

    @cached_property
    def _old_state(self) -> Folder:
        state_root = self.out / "state"
        snapshots = [
            state_root / name
            for name in state_root.children()
            if not name.startswith("_")
        ]
        if not snapshots:
            self._start_from_stored_sets(state_root / "start")
        latest_state = max(
            snapshots or [state_root / "start"],
            key=lambda state: len(_read_state_days(state)),
        )
        if self.day in _read_state_days(latest_state):
            raise ValueError(f"{latest_state.path} contains {self.day} already")
        return latest_state

    def _start_from_stored_sets(self, target: Folder) -> None:
        paths = [self.data.path("whole_profiles"), self.data.path("daily_profiles")]
        fields = rebalance_lines(read_profile_sets(self.spark, paths))
        buckets = get_shuffle_partitions(fields)
        merged = merge_fields(fields).repartition(buckets, "uid")
        with staged_overwrite(target) as staging:
            run_concurrently(
                self.spark,
                lambda: write_bucketed(merged, staging, "uid", buckets),
                lambda: write_quarantine(
                    profile_text.filter_invalid(fields), self.folder("whole")
                ),
            )
            staging.write_note(_DAYS_METADATA_FILE, "[]")

    @cached_property
    def _user_tags(self) -> DataFrame:
        return read_tag_table(self.spark, self.folder("user_tags").path, "pc_tags_incr")

    @cached_property
    def _records(self) -> DataFrame:
        return with_load_commands(
            materialize(build_pc_incr_records(self._user_tags, self.policy)),
            self.policy,
        )


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = NIGHTLY_DAY,
) -> DataFrame:
    """Run the nightly pipeline: daily profiles, increment, whole profile, user tags, load records.

    A restart resumes after the last completed stage. Runs that share an ``out_dir`` update the
    whole profile incrementally, and a missed day can be backfilled. Returns one row per user with
    the merged profile and, for existing users with a profile on ``day``, the record that loads
    that day's tags into the stores.
    """
    data = Warehouse(spark, data_dir)
    pipeline = NightlyPipeline(data, data.output(out_dir, "nightly"), day)
    pipeline.run()
    return pipeline.summary()


def _read_state(state: Folder) -> DataFrame:
    return read_bucketed(state, PROFILE_SCHEMA, "uid")


def _write_state(
    profiles: DataFrame, target: Folder, buckets: int, days: list[str]
) -> None:
    with staged_overwrite(target) as staging:
        write_bucketed(profiles, staging, "uid", buckets)
        staging.write_note(_DAYS_METADATA_FILE, json.dumps(sorted(days)))


def _read_state_days(state: Folder) -> list[str]:
    return json.loads(state.read_note(_DAYS_METADATA_FILE))
