"""Typed profile tables, updated incrementally each day and published for the browser export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    to_date,
)

from tagloom.folders import Folder
from tagloom.operators import profile_text
from tagloom.operators.profiles import explode_entries, sum_entries
from tagloom.plans.profiles.gathering import partition_lines_by_user
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import LAST_PROFILE_DAY, WHOLE_PROFILE_DAY, parse_day
from tagloom.sinks.keyed_table import Bucketing, KeyedTable
from tagloom.sinks.tables import quarantine_folder, write_table, write_table_days
from tagloom.sources.days import ALL_DAYS, Days, collect_distinct_days
from tagloom.sources.lines import rebalance_lines, stored_days
from tagloom.workspace import materialize


class WholeProfileTable:
    """Whole profile table, keyed by ``uid`` and ``rule_id``, that tracks which days were applied."""

    def __init__(self, folder: Folder):
        # Each task sorts existing entries as well as aggregating, so a bucket is a third of a partition.
        bucketing = Bucketing("uid", per_partition=3)
        self._table = KeyedTable(
            folder, ["uid", "rule_id"], sought=["uid"], bucketing=bucketing
        )

    @property
    def applied_days(self) -> list[str]:
        return self._table.progress.get("days", [])

    def create(self, whole_lines: DataFrame) -> None:
        """Initialize the table from whole profile lines if it does not exist."""
        if not self._table.exists:
            self._merge(whole_lines, "whole", [])

    def apply_days(
        self, daily_lines: DataFrame, available_days: list[str]
    ) -> list[str]:
        """Merge the ``available_days`` that have not been applied yet, and return them.

        Several days may be pending after an outage. They are committed as a single version because
        the merge is order-independent.
        """
        pending_days = [day for day in available_days if day not in self.applied_days]
        if pending_days:
            # The merge reads its input several times, so filter once and materialize the result.
            lines = materialize(daily_lines.filter(col("day_id").isin(pending_days)))
            self._merge(
                lines, pending_days[0], sorted(self.applied_days + pending_days)
            )
        return pending_days

    def read(self) -> DataFrame:
        return self._table.read()

    def _merge(self, lines: DataFrame, merge_id: str, days: list[str]) -> None:
        entries = partition_lines_by_user(
            lines, self._table.tasks_for(lines), _parse_entries, _aggregate_entries
        )
        users = lines.select(profile_text.uid_expr().alias("uid"))
        # Write the quarantine first: once the days are committed, a restart would skip them.
        quarantine = quarantine_folder(self._table.folder) / f"merge={merge_id}"
        write_table(
            profile_text.get_invalid_lines(rebalance_lines(lines)).hint("rebalance"),
            quarantine,
        )
        self._table.merge(entries, _aggregate_entries, {"days": days}, among=users)


def whole_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Idempotently upsert daily profiles into the typed whole profile table.

    Creates the table on first use, merges any of ``days`` not yet applied and returns the table.
    ``last_day`` is the latest day that contributed an entry.
    """
    data = Warehouse(spark, data_dir)
    table = WholeProfileTable(data.output(out_dir, "whole_profile_table"))
    table.create(data.whole_lines())
    available_days = collect_distinct_days(
        stored_days(spark, data.path("daily_profiles"), days)
    )
    table.apply_days(data.daily_lines(days), available_days)
    return table.read()


def profile_to_user_tags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = LAST_PROFILE_DAY,
    whole_day: str = WHOLE_PROFILE_DAY,
) -> DataFrame:
    """Publish the profiles' id lists as the browser tag snapshot for ``day``.

    ``updtime`` is the last day on which the user had any id; whole profile rows are dated
    ``whole_day``. A rerun overwrites only the partition for ``day``.
    """
    data = Warehouse(spark, data_dir)
    day_filter = Days.only(day)
    exploded_tags = profile_text.get_valid_fields(data.profile_lines()).select(
        "uid",
        coalesce(to_date("day_id"), lit(parse_day(whole_day))).alias("seen"),
        explode(profile_text.split_ids()).alias("tag"),
    )
    user_tags = exploded_tags.groupBy("uid").agg(
        array_join(sort_array(collect_set("tag")), ",").alias("tags"),
        F.max("seen").alias("updtime"),
        lit(day).alias("day_id"),
    )
    target_days = spark.range(1).select(lit(day).alias("day_id"))
    return day_filter.select(
        write_table_days(user_tags, data.output(out_dir, "user_tags"), target_days)
    )


def _parse_entries(lines: DataFrame) -> DataFrame:
    return explode_entries(profile_text.parse_valid_profiles(lines)).selectExpr(
        "uid", "rule_id", "weight", "advs", "day_id AS last_day"
    )


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    return sum_entries(entries, ["uid"], F.max("last_day").alias("last_day"))
