"""Stream a dataset's files in micro-batches of bounded size.

Catch-up and long-running queries read the same files through the same source, whose checkpoint
records each file once. Either mode can therefore resume from the other's checkpoint.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from tagloom.folders import Folder
from tagloom.plans.warehouse import Warehouse
from tagloom.sources.lines import LINE_SCHEMA, is_archive, with_file_metadata
from tagloom.sources.tables import TAG_SCHEMAS

BATCH_BYTES = 16 * 1024**3
# Maximum fraction of the data a catch-up run processes before it has results and can be resumed.
CATCH_UP_FRACTION = 1 / 3

FILE_BYTES = "file_bytes"


def read_dataset_stream(
    warehouse: Warehouse, dataset: str, batch_bytes: int
) -> DataFrame:
    """Stream rows from a dataset's existing and new files, adding the source file's size."""
    source = Folder(warehouse.spark, warehouse.path(dataset))
    # By default, Spark ignores files with a timestamp more than a week older than the newest.
    reader = warehouse.spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The file source requires a folder or a glob, so express a single file as a glob.
    path = f"{source.path[:-1]}[{source.path[-1]}]" if source.is_file() else source.path
    file_bytes = col("_metadata.file_size").alias(FILE_BYTES)
    if dataset in TAG_SCHEMAS or is_archive(source.path):
        table = reader.schema(TAG_SCHEMAS.get(dataset, LINE_SCHEMA)).parquet(path)
        return table.select("*", file_bytes)
    return with_file_metadata(reader.text(path, recursiveFileLookup=True), file_bytes)


def catch_up_bytes(warehouse: Warehouse, dataset: str) -> int:
    """Return the default batch size in bytes for replaying a stored dataset."""
    total_bytes = Folder(warehouse.spark, warehouse.path(dataset)).contents().bytes
    return max(1, min(BATCH_BYTES, math.ceil(total_bytes * CATCH_UP_FRACTION)))


def split_into_batches(
    micro_batch: DataFrame, epoch_id: int, batch_bytes: int, marker_dir: Folder
) -> Iterator[tuple[DataFrame, int]]:
    """Yield ``(batch, batch_id)`` pairs, splitting a micro-batch if a file exceeds ``batch_bytes``.

    The batch IDs are recorded in the name of a marker file in ``marker_dir``, so a micro-batch
    retried after a restart is split the same way even if the limit has changed.
    """
    marker = next(iter(marker_dir.children()), None)
    recorded_epoch_id, first_id, num_batches = (
        map(int, marker.split("_")) if marker else (-1, epoch_id, 0)
    )
    if recorded_epoch_id != epoch_id:
        # Spark exceeds the limit only for a single-file micro-batch, so one row is enough to check.
        row = micro_batch.select(FILE_BYTES).first()
        first_id = first_id + num_batches
        num_batches = math.ceil(row[0] / batch_bytes) if row else 1
        if marker:
            (marker_dir / marker).move_to(
                marker_dir / f"{epoch_id}_{first_id}_{num_batches}"
            )
        else:
            marker_dir.write_note(f"{epoch_id}_{first_id}_{num_batches}")
    rows = micro_batch.drop(FILE_BYTES)
    bucket = pmod(xxhash64(*rows.columns), num_batches)
    for index in range(num_batches):
        yield (
            rows.filter(bucket == index) if num_batches > 1 else rows
        ), first_id + index
