"""Base class for streaming jobs, which apply each batch of files to stored tables exactly once.

Lines may arrive days late and must still be counted, so state cannot be evicted by a watermark.
State that grows with the number of users is therefore kept in the table itself: a batch reads only
the affected keys and writes only the changed rows. Spark retries the last batch after a restart,
so writes are idempotent: each either overwrites its previous attempt or is skipped because the
table has already committed the batch.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagloom.folders import Folder
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.keyed_table import KeyedTable
from tagloom.sinks.tables import quarantine_folder, write_table
from tagloom.sources.lines import with_line_numbers
from tagloom.streaming.feeds import (
    BATCH_BYTES,
    FILE_BYTES,
    read_dataset_stream,
    split_into_batches,
    catch_up_bytes,
)


class LiveTable(ABC):
    """A table in ``out`` that is updated from one stream and checkpointed in ``_checkpoints``."""

    needs_line_numbers = False

    def __init__(self, out: Folder):
        self.out = out
        self.spark = out.spark

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the stream that feeds ``apply``: the input itself or a streaming aggregation."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one batch. Reapplying the latest batch must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last applied batch."""

    def follow(
        self,
        warehouse: Warehouse,
        dataset: str,
        trigger_interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start streaming a dataset into the table.

        The query runs every ``trigger_interval`` (e.g. '1 minute'), or until caught up if none is
        given. Each batch covers at most roughly ``batch_bytes`` of source files.
        """
        checkpoint = self.out.beside("_checkpoints")

        def process_micro_batch(micro_batch: DataFrame, epoch_id: int) -> None:
            if FILE_BYTES not in micro_batch.columns:
                # Aggregation updates are small regardless of file size, so they need no splitting.
                self.apply(micro_batch, epoch_id)
                return
            if self.needs_line_numbers and "file" in micro_batch.columns:
                micro_batch = with_line_numbers(micro_batch)
            rows = micro_batch.drop("file", "split")
            marker_dir = checkpoint / "batches"
            for batch, batch_id in split_into_batches(
                rows, epoch_id, batch_bytes, marker_dir
            ):
                self.apply(batch, batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(read_dataset_stream(warehouse, dataset, batch_bytes))
            .writeStream.outputMode("update")
            .foreachBatch(process_micro_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def replay(self, warehouse: Warehouse, dataset: str) -> DataFrame:
        """Stream a dataset's unprocessed files into the table and return the updated table."""
        query = self.follow(
            warehouse, dataset, batch_bytes=catch_up_bytes(warehouse, dataset)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.out.exists():
            # A dataset with no files triggers no batch, so initialize the empty table here.
            empty_df = self.spark.createDataFrame(
                [], read_dataset_stream(warehouse, dataset, BATCH_BYTES).schema
            )
            self.apply(self.prepare(empty_df.drop(FILE_BYTES, "file", "split")), -1)
        return self.read()

    def quarantine(self, rejected: DataFrame, batch_id: int | str) -> None:
        write_table(
            rejected.hint("rebalance"),
            quarantine_folder(self.out) / f"batch={batch_id}",
        )


def is_batch_committed(table: KeyedTable, batch_id: int) -> bool:
    return "batch" in table.progress and table.progress["batch"] >= batch_id


def batch_progress(batch_id: int) -> dict:
    """Return the progress metadata to commit with a batch's changes."""
    return {"batch": batch_id}
