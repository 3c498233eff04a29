"""Writers for compressed text outputs: profile lines and sharded bulk-load records."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from tagloom.folders import Folder
from tagloom.functions.text import to_safe_folder_name
from tagloom.operators.lookup import get_shuffle_partitions
from tagloom.sinks.publish import staged_overwrite

# Target records per shard file. The number of files per shard is capped by the writer count.
RECORDS_PER_SHARD_FILE = 100_000


def write_lines(
    lines: DataFrame,
    folder: Folder,
    max_files: int,
    partition_by: Sequence[str] = (),
    compression: str = "gzip",
    stored: bool = False,
) -> None:
    """Write the ``line`` column to a new directory, with at most ``max_files`` files per partition.

    Any other columns act as a salt to distribute duplicate lines across files. If the shuffle
    partition count exceeds ``max_files``, a shuffle precedes the coalesce to preserve upstream
    parallelism. Set ``stored`` to skip that shuffle when the lines are already materialized.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    row_hash = xxhash64(*lines.columns)
    if partition_by:
        # Assign a partition's files to consecutive tasks; hash partitioning would cause collisions.
        num_tasks = get_shuffle_partitions(lines)
        first_task_id = pmod(xxhash64(*partition_by), lit(num_tasks))
        task_id = (
            first_task_id + pmod(row_hash, lit(min(max_files, num_tasks)))
        ) % num_tasks
        repartitioned_df = lines.repartitionById(num_tasks, task_id.cast("int"))
    elif get_shuffle_partitions(lines) > max_files and not stored:
        repartitioned_df = lines.repartition(row_hash).coalesce(max_files)
    else:
        repartitioned_df = lines.coalesce(max_files)
    writer = repartitioned_df.select(*partition_by, "line").write.partitionBy(
        *partition_by
    )
    writer.option("maxRecordsPerFile", 0).text(folder.path, compression=compression)


def write_shards(
    records: DataFrame, out: Folder, writers: int, by: Sequence[str] = ()
) -> None:
    """Overwrite ``out`` with gzip files of the ``kv`` column, partitioned by ``partition_id``.

    Each shard has at most ``writers`` evenly sized files, one per task. The records are counted
    first, so they should be materialized. Columns in ``by`` add outer partition levels.
    """
    if writers < 1:
        raise ValueError("writers must be at least 1")
    num_records, max_shard_id = records.agg(count("*"), F.max("partition_id")).first()
    num_shards = (max_shard_id or 0) + 1
    files_per_shard = (
        min(writers, math.ceil(num_records / num_shards / RECORDS_PER_SHARD_FILE)) or 1
    )
    task_id = expr(
        f"partition_id * {files_per_shard} + pmod(hash(kv), {files_per_shard})"
    )
    repartitioned_df = records.select(*by, "partition_id", "kv").repartitionById(
        num_shards * files_per_shard, task_id
    )
    with staged_overwrite(out) as staging:
        writer = repartitioned_df.write.partitionBy(*by, "partition_id").option(
            "maxRecordsPerFile", 0
        )
        writer.text(staging.path, compression="gzip", lineSep="\n")


def write_lists(members_df: DataFrame, owner_column: str, out: Folder) -> None:
    """Overwrite ``out`` with one ``list=<owner>`` JSON Lines partition per ``owner_column`` value.

    Range partitioning on owner and uid keeps a small list in one file and splits a large one
    across tasks.
    """
    lists_df = members_df.withColumn("list", to_safe_folder_name(col(owner_column)))
    with staged_overwrite(out) as staging:
        repartitioned_df = lists_df.repartitionByRange(
            get_shuffle_partitions(lists_df), "list", "uid"
        )
        repartitioned_df.write.partitionBy("list").json(
            staging.path, compression="gzip"
        )
