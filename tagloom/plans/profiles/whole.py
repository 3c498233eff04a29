"""Merge profile sets into one whole profile per user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagloom.folders import Folder
from tagloom.operators import profile_text, tag_lists
from tagloom.operators.lookup import get_shuffle_partitions
from tagloom.operators.profiles import build_profiles, merge_profiles
from tagloom.plans.profiles.gathering import partition_by_user
from tagloom.plans.profiles.stored import (
    FIELDS,
    SUMMED_MARKER,
    read_profile_sets,
    write_profiles,
)
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import WHOLE_FILES
from tagloom.sinks.publish import check_no_overlap, staged_overwrite
from tagloom.sinks.tables import write_quarantine
from tagloom.sources.lines import rebalance_lines
from tagloom.workspace import materialize, run_concurrently


def merge_fields(fields: DataFrame) -> DataFrame:
    """Parse ``fields`` and merge the valid rows into one typed profile per uid."""
    return merge_profiles(profile_text.filter_valid(profile_text.parse_fields(fields)))


def write_merged(
    fields: DataFrame,
    out: Folder,
    max_files: int = WHOLE_FILES,
    base: DataFrame | None = None,
) -> DataFrame:
    """Overwrite ``out`` with the merged valid profiles and return them; quarantine invalid rows.

    ``base`` is the optional output of a previous merge. Only its users that also appear in
    ``fields`` are parsed and merged. The rest, typically almost all users, are copied unchanged.
    """
    if base is None:
        # Each merge task holds two sorts at once, so halve the partition size.
        num_tasks = 2 * get_shuffle_partitions(fields)
        profiles = partition_by_user(
            fields, col("uid"), "tax", num_tasks, usual=merge_fields, hot=merge_fields
        )
        merged_df = profile_text.to_fields(profiles)
    else:
        active_users = fields.select("uid").distinct()
        affected_df = base.join(active_users, "uid", "left_semi").withColumn(
            "is_summed", lit(True)
        )
        unchanged_df = base.join(active_users, "uid", "left_anti").select(*FIELDS)
        merged_df = profile_text.to_fields(
            merge_fields(fields.unionByName(affected_df))
        ).union(unchanged_df)

    def write_to_staging(staging: Folder) -> DataFrame:
        materialized_df = materialize(merged_df)
        write_profiles(materialized_df, staging, max_files)
        staging.write_note(SUMMED_MARKER)
        return materialized_df

    with staged_overwrite(out) as staging:
        written_df, _ = run_concurrently(
            out.spark,
            lambda: write_to_staging(staging),
            lambda: write_quarantine(profile_text.filter_invalid(fields), out),
        )
    return written_df


def run_whole(
    spark: SparkSession,
    profile_paths: Sequence[str],
    out_dir: str,
    max_files: int = WHOLE_FILES,
    base_path: str | None = None,
) -> DataFrame:
    """Merge every profile found in ``profile_paths`` and write the result as gzip text.

    The output is valid input for the next run, regardless of how large the summed weights are.
    Passing it unmodified as ``base_path`` makes that run much cheaper. The output must not overlap
    an input, and replaces the previous output only once complete. Invalid lines are quarantined
    with a reason. Returns the merged ``uid``, ``ids`` and ``tax``.
    """
    out = Folder(spark, out_dir)
    base_paths = [base_path] if base_path else []
    check_no_overlap(out, [*profile_paths, *base_paths])
    base = read_profile_sets(spark, base_paths) if base_paths else None
    return write_merged(
        rebalance_lines(read_profile_sets(spark, profile_paths)), out, max_files, base
    )


def whole_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the stored whole profile and all daily profiles into a new whole profile.

    For each user, union the id lists, sum the weights and union each id's sites.
    """
    data = Warehouse(spark, data_dir)
    input_paths = [data.path("whole_profiles"), data.path("daily_profiles")]
    return run_whole(spark, input_paths, data.output(out_dir, "whole_profiles").path)


def tag_list_combine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine an external tagger's weighted item lists into one stored profile per user.

    Items whose weight is not a valid 32-bit number are quarantined.
    """
    data = Warehouse(spark, data_dir)
    out = data.output(out_dir, "tag_list_profiles")
    entries = materialize(
        tag_lists.sum_items(tag_lists.parse_items(rebalance_lines(data.tag_lists())))
    )
    profiles = materialize(profile_text.to_fields(build_profiles(entries, ["uid"])))
    with staged_overwrite(out) as staging:
        run_concurrently(
            spark,
            lambda: write_profiles(profiles, staging, WHOLE_FILES),
            lambda: write_quarantine(tag_lists.rejected_items(entries), out),
        )
        staging.write_note(SUMMED_MARKER)
    return profiles
