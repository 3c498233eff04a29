"""Read logs, rule files and stored profiles as rows of ``line_no``, ``day_id`` and ``line``.

Each reader accepts plain or compressed text files, or an archive: a Parquet table with those
columns, identified by a path that ends in ``.parquet``.

Numbering the lines of text files requires an extra scan, so their ``line_no`` is null unless
explicitly requested.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    shiftrightunsigned,
    substring_index,
    xxhash64,
)

from tagloom.folders import Folder
from tagloom.operators.lookup import Lookup
from tagloom.operators.ranking import rank_within_groups
from tagloom.settings import DAY_PATTERN
from tagloom.sources.days import ALL_DAYS, Days, build_days_df

LINE_SCHEMA = "line_no bigint, day_id string, line string"

_DAY_FOLDER = re.compile(f"(?:[a-z_]+=)?({DAY_PATTERN})")
_LINES_PER_RUN = 4096
_MAX_TASKS_PER_SPLIT = 64


def is_archive(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def with_file_metadata(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the unnumbered lines of a text scan or stream with their ``file`` and ``split``."""
    day = regexp_extract("_metadata.file_path", f"[/=]({DAY_PATTERN})/[^/]+$", 1)
    return text_df.select(
        lit(None).cast("bigint").alias("line_no"),
        nullif(day, lit("")).alias("day_id"),
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        *extra_cols,
    )


def line_number_base(file_path: Column) -> Column:
    """Return the offset added to a line's 1-based position in its file to get its ``line_no``.

    The offset is a hash of the file name and its parent (day) folder name, so line numbers are
    stable across reads, regardless of which other files are read or where the dataset is moved.
    """
    return shiftrightunsigned(xxhash64(substring_index(file_path, "/", -2)), 2)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Populate ``line_no`` without shuffling the lines.

    ``lines`` must come from ``with_file_metadata`` and cover complete files.
    """
    rows = lines.withColumn("_row", monotonically_increasing_id())
    splits = rows.groupBy("file", "split").agg(
        F.count("*").alias("_lines"), F.max("_row").alias("_last_row")
    )
    last_position = F.sum("_lines").over(Window.partitionBy("file").orderBy("split"))
    offset = line_number_base(col("file")) + last_position - col("_last_row")
    offsets = Lookup(
        splits.select("file", "split", offset.alias("_offset")), ["file", "split"]
    )
    numbered = offsets.join(rows, stored=True).withColumn(
        "line_no", expr("_row + _offset")
    )
    return numbered.select(*lines.columns)


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read all lines from a file, a glob pattern or a folder (recursively)."""
    source = Folder(spark, path)
    if is_archive(source.path):
        return _read_archive(source)
    return _read_text(spark, [source.path], numbered)


def read_daily_lines(
    spark: SparkSession, path: str, days: Days = ALL_DAYS, numbered: bool = False
) -> DataFrame:
    """The lines of some days. Text lies in folders named ``2024-03-01`` or ``day_id=2024-03-01``.

    ``path`` is the parent of the day folders or one of them. Other days' files are not listed.
    """
    source = Folder(spark, path)
    if is_archive(source.path):
        return days.select(_read_archive(source))
    paths = [folder.path for _, folder in _iter_day_folders(source, days)]
    return (
        _read_text(spark, paths, numbered)
        if paths
        else spark.createDataFrame([], LINE_SCHEMA)
    )


def stored_days(spark: SparkSession, path: str, days: Days = ALL_DAYS) -> DataFrame:
    """Return the ``day_id`` values that ``read_daily_lines`` covers, without reading the lines."""
    source = Folder(spark, path)
    if is_archive(source.path):
        return days.select(_read_archive(source)).select("day_id")
    return build_days_df(spark, [day for day, _ in _iter_day_folders(source, days)])


def get_day_fingerprints(
    spark: SparkSession, path: str, days: Days = ALL_DAYS
) -> dict[str, str]:
    """Return a fingerprint for each stored day that changes when new lines arrive for it."""
    source = Folder(spark, path)
    if is_archive(source.path):
        counts = days.select(_read_archive(source)).groupBy("day_id").count().collect()
        return {day: f"{count} lines" for day, count in counts}
    fingerprints = defaultdict(str)
    for day, folder in _iter_day_folders(source, days):
        fingerprints[day] += "{} files, {} bytes;".format(*folder.contents())
    return dict(fingerprints)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read order-sensitive files as ``line_no`` and ``line``, numbered from 1 by file name."""
    source = Folder(spark, path)
    if is_archive(source.path):
        return _read_archive(source).drop("day_id")
    lines = spark.read.text(source.path).select(
        lit(source.path).alias("source"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    numbered = rank_within_groups(
        lines, ["source"], ["file_path", "file_block_start", "position"]
    )
    return numbered.select(col("place").alias("line_no"), "line")


def rebalance_lines(lines: DataFrame) -> DataFrame:
    """Repartition freshly read lines if their splits would leave at least half the cores idle.

    Parsing a line costs far more than shuffling it, and gzip files and single row groups are not
    splittable. Lines are assigned by position, so task retries are deterministic, and in contiguous
    chunks, so each task sees few days. Inputs with enough splits are returned unchanged.
    """
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    num_splits = lines.rdd.getNumPartitions()
    if not 0 < 2 * num_splits <= num_cores:
        return lines
    num_tasks = min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT)
    chunk_id = f"monotonically_increasing_id() div {_LINES_PER_RUN}"
    offset = f"spark_partition_id() * {num_tasks // num_splits}"
    return lines.repartitionById(
        num_tasks, expr(f"int(({offset} + {chunk_id}) % {num_tasks})")
    )


def _iter_day_folders(source: Folder, days: Days) -> Iterator[tuple[str, Folder]]:
    if not source.exists():
        raise FileNotFoundError(source.path)
    if _DAY_FOLDER.fullmatch(source.name):
        folders = {source.name: source}
    else:
        folders = {
            name: source / name for name in source.children() if name[0] not in "_."
        }
    for name, folder in folders.items():
        day_match = _DAY_FOLDER.fullmatch(name)
        if not day_match:
            raise ValueError(f"{folder.path} is not a day folder")
        if day_match[1] in days:
            yield day_match[1], folder


def _read_archive(source: Folder) -> DataFrame:
    table = source.spark.read.schema(LINE_SCHEMA).parquet(source.path)
    return table.select("line_no", "day_id", "line")


def _read_text(spark: SparkSession, paths: list[str], numbered: bool) -> DataFrame:
    lines = with_file_metadata(spark.read.text(paths, recursiveFileLookup=True))
    return (with_line_numbers(lines) if numbered else lines).drop("file", "split")
