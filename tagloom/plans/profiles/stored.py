"""Lossless reading and writing of profile folders.

A folder contains gzip text, plus Parquet files in ``_apart`` for the few profiles that cannot be
serialized as text lines. Merge output has a ``_summed`` marker: its weights are aggregated, so
the weight limit does not apply to them. Spark's built-in readers ignore both paths.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_replace

from tagloom.folders import Folder
from tagloom.operators import profile_text
from tagloom.sinks.text import write_lines
from tagloom.sources.days import partition_values
from tagloom.sources.lines import is_archive, with_file_metadata, read_lines
from tagloom.workspace import run_concurrently

LINE_UNSAFE_DIR = "_apart"
SUMMED_MARKER = "_summed"
FIELDS = ("uid", "ids", "tax")

_SEARCH_GLOB_PREFIXES = ("", "*/", "*/*/")


def write_profiles(
    fields: DataFrame, folder: Folder, max_files: int, day_column: str | None = None
) -> None:
    """Write materialized ``uid``, ``ids`` and ``tax`` to a new folder, optionally partitioned by day."""
    partition_cols = [day_column] if day_column else []
    lines = profile_text.to_lines(fields)
    line_unsafe_df = fields.filter(profile_text.is_line_unsafe()).select(
        *partition_cols, *FIELDS
    )
    _, line_unsafe_count = run_concurrently(
        folder.spark,
        lambda: write_lines(lines, folder, max_files, partition_cols, stored=True),
        line_unsafe_df.count,
    )
    if not line_unsafe_count:
        return
    line_unsafe_df.hint("rebalance").write.partitionBy(*partition_cols).parquet(
        (folder / LINE_UNSAFE_DIR).path
    )
    if day_column:
        for day in partition_values(folder / LINE_UNSAFE_DIR, day_column):
            partition_dir = f"{day_column}={day}"
            (folder / LINE_UNSAFE_DIR / partition_dir).move_to(
                folder / partition_dir / LINE_UNSAFE_DIR
            )
        (folder / LINE_UNSAFE_DIR).discard()


def read_profile_sets(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read profile sets as fields, including the line-unsafe profiles stored as Parquet.

    Each row includes its ``source`` path and an ``is_summed`` flag.
    """
    if not paths:
        raise ValueError("at least one profile folder is required")
    dfs = [
        _read_profile_set(Folder(spark, path)).withColumn("source", lit(str(path)))
        for path in paths
    ]
    return reduce(DataFrame.unionByName, dfs)


def _read_profile_set(source: Folder) -> DataFrame:
    spark = source.spark
    if is_archive(source.path):
        lines = read_lines(spark, source.path).withColumn("is_summed", lit(False))
        return profile_text.split_fields(lines)
    markers = [marker.escaped_path for marker in _find_paths(source, SUMMED_MARKER)]
    parent_dir = regexp_replace("file", "^[^/]*(//[^/]*)?|[^/]*$", "")
    is_summed = (
        concat(parent_dir, lit(SUMMED_MARKER)).isin(markers) if markers else lit(False)
    )
    lines = with_file_metadata(spark.read.text(source.path, recursiveFileLookup=True))
    fields = profile_text.split_fields(
        lines.select("line_no", "day_id", "line", is_summed.alias("is_summed"))
    )
    if parquet_globs := [
        f"{folder.path}/*.parquet" for folder in _find_paths(source, LINE_UNSAFE_DIR)
    ]:
        line_unsafe_df = spark.read.parquet(*parquet_globs).withColumn(
            "is_summed", lit(True)
        )
        return fields.unionByName(line_unsafe_df, allowMissingColumns=True)
    return fields


def _find_paths(source: Folder, name: str) -> list[Folder]:
    return [
        path
        for prefix in _SEARCH_GLOB_PREFIXES
        for path in (source / f"{prefix}{name}").matches()
    ]
