"""Build the increment: the daily profiles of users who already exist in the whole profile."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.folders import Folder
from tagloom.operators.increments import repeat_lines_per_match, with_status
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import INCREMENT_FILES
from tagloom.sinks.publish import check_no_overlap, staged_overwrite_days
from tagloom.sinks.text import write_lines
from tagloom.sources.days import ALL_DAYS, Days
from tagloom.sources.lines import read_daily_lines, read_lines, stored_days


def run_increment(
    spark: SparkSession,
    whole_path: str,
    daily_path: str,
    out_dir: str,
    days: Days = ALL_DAYS,
    max_files: int = INCREMENT_FILES,
) -> DataFrame:
    """Write the known users' daily lines, unchanged, as gzip text partitioned by day.

    Each line is emitted once per whole profile line with the same uid, so exactly once if the whole
    profile is the output of a merge. A rerun overwrites its day partitions and a failed run
    leaves them unchanged. Returns ``day_id``, ``uid`` and ``line``.
    """
    out = Folder(spark, out_dir)
    check_no_overlap(out, [whole_path, daily_path])
    daily_lines = read_daily_lines(spark, daily_path, days)
    increment = repeat_lines_per_match(daily_lines, read_lines(spark, whole_path))
    with staged_overwrite_days(out, stored_days(spark, daily_path, days)) as staging:
        write_lines(increment, staging, max_files, ["day_id"])
    return increment.select("day_id", "uid", "line")


def incr_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Select and store each day's profile lines for users who exist in the whole profile."""
    data = Warehouse(spark, data_dir)
    input_paths = map(data.path, ("whole_profiles", "daily_profiles"))
    return run_increment(
        spark, *input_paths, data.output(out_dir, "increments").path, days
    )


def incr_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the daily profile lines by user status: known, returning or new.

    Known users are in the whole profile; returning users only have a daily profile from an earlier
    day. Every non-empty line is written once, unchanged, partitioned by day and status.
    """
    data = Warehouse(spark, data_dir)
    classified = with_status(data.daily_lines(), data.whole_lines())
    days_to_overwrite = stored_days(spark, data.path("daily_profiles"))
    with staged_overwrite_days(
        data.output(out_dir, "split_profiles"), days_to_overwrite
    ) as staging:
        write_lines(classified, staging, INCREMENT_FILES, ["day_id", "status"])
    return classified.drop("line")
