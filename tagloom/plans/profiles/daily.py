"""Build one tag profile per user and day from the raw log."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tagloom.folders import Folder
from tagloom.operators import profile_text
from tagloom.operators.actions import parse_log
from tagloom.operators.profiles import build_profiles
from tagloom.operators.tagging import extract_rejects, count_items, drop_rejects
from tagloom.plans.profiles.stored import FIELDS, read_profile_sets, write_profiles
from tagloom.plans.warehouse import Warehouse, read_tagger
from tagloom.settings import DAILY_FILES
from tagloom.sinks.publish import check_no_overlap, staged_overwrite_days
from tagloom.sinks.tables import write_quarantine
from tagloom.sources.days import ALL_DAYS, Days, partition_values
from tagloom.sources.lines import read_daily_lines, rebalance_lines, stored_days
from tagloom.workspace import materialize, run_concurrently

_INPUTS = ("action_log", "private_rules", "group_dict")
_TAGGED_COLUMNS = ("uid", "sid", "page", "title")


def run_daily(
    spark: SparkSession,
    log_path: str,
    rules_path: str,
    dictionary_path: str,
    out_dir: str,
    days: Days = ALL_DAYS,
    max_files: int = DAILY_FILES,
) -> DataFrame:
    """Write the profiles for ``days`` of the log as gzip text, partitioned by arrival day.

    A rerun overwrites its day partitions and a failed run leaves them unchanged. Invalid log lines
    are quarantined, and profiles that cannot be serialized as a line are stored separately in
    their day's partition. Returns ``day_id``, ``uid``, ``ids`` and ``tax``.
    """
    out = Folder(spark, out_dir)
    check_no_overlap(out, [log_path, rules_path, dictionary_path])
    tagger = read_tagger(spark, rules_path, dictionary_path)
    parsed = parse_log(
        rebalance_lines(read_daily_lines(spark, log_path, days)), _TAGGED_COLUMNS
    )
    profiles_and_rejects = materialize(
        _build_profiles_by(tagger.items_and_rejects(parsed), "day_id", "rejected")
    )
    profiles = drop_rejects(profiles_and_rejects)
    days_to_overwrite = stored_days(spark, log_path, days)
    with staged_overwrite_days(out, days_to_overwrite) as staging:
        run_concurrently(
            spark,
            lambda: write_profiles(profiles, staging, max_files, "day_id"),
            lambda: write_quarantine(
                extract_rejects(profiles_and_rejects), out, days_to_overwrite
            ),
        )
    return profiles


def daily_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Build and store one tag profile per user from each day's log and the two rule files.

    An action is tagged with the private rule matching its page and every public group matching its
    title. A profile records the user's count of each id for that day and the source sites.
    """
    data = Warehouse(spark, data_dir)
    input_paths = map(data.path, _INPUTS)
    return run_daily(
        spark, *input_paths, data.output(out_dir, "daily_profiles").path, days
    )


def daily_profile_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Rebuild the daily profiles by event day, deduplicating redelivered lines.

    Each rebuilt day overwrites its ``event_day`` partition and gets a completion marker for
    ``run_name``. A rerun with the same name skips completed days. The default name is a fingerprint
    of the input files, so an interrupted backfill resumes, but starts over if new log data has
    arrived. Returns the profiles for all days, including skipped ones.
    """
    data = Warehouse(spark, data_dir)
    out = data.output(out_dir, "daily_profiles")
    marker = f"_finished-{run_name or _fingerprint_inputs(data)}"
    existing_days = partition_values(out, "event_day")
    completed_days = [
        day for day in existing_days if (out / f"event_day={day}" / marker).exists()
    ]
    actions = data.actions("fingerprint", "event_day", *_TAGGED_COLUMNS)
    pending = actions.dropna(subset="event_day").filter(
        ~col("event_day").isin(completed_days)
    )
    # Tag before deduplicating so that only tagged actions are shuffled, without their text columns.
    items = data.tagger().items(pending).drop("match_key").distinct()
    profiles = materialize(_build_profiles_by(items, "event_day"))
    days_to_overwrite = profiles.select("event_day")
    with staged_overwrite_days(out, days_to_overwrite) as staging:
        write_profiles(profiles, staging, DAILY_FILES, "event_day")
        for day in partition_values(staging, "event_day"):
            (staging / f"event_day={day}").write_note(marker)
    for day in completed_days:
        stored_profiles = read_profile_sets(spark, [(out / f"event_day={day}").path])
        profiles = profiles.union(stored_profiles.select(to_date(lit(day)), *FIELDS))
    return profiles


def _build_profiles_by(items: DataFrame, *group_cols: str) -> DataFrame:
    # Put uid first: Spark sorts by a prefix of the first key, which distinguishes uids but not days.
    keys = ["uid", *group_cols]
    profiles = profile_text.to_fields(build_profiles(count_items(items, keys), keys))
    return profiles.select(*group_cols, "uid", "ids", "tax")


def _fingerprint_inputs(data: Warehouse) -> str:
    sources = [Folder(data.spark, data.path(dataset)) for dataset in _INPUTS]
    metadata = [(*source.contents(), source.modified()) for source in sources]
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]
