"""Measure the size of the shuffle files a job writes in a local Spark session."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Return the number of shuffle bytes written by the job.

    File sizes are recorded after every checkpoint, since the files may be cleaned up from then on.
    """
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    file_sizes = {}

    def record_file_sizes() -> None:
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = file_sizes.get(path) or path.stat().st_size

    def checkpoint_and_record(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        record_file_sizes()
        return checkpointed_df

    record_file_sizes()
    baseline_bytes = sum(file_sizes.values())
    with patch.object(df_class, "checkpoint", checkpoint_and_record):
        job().checkpoint()
    return sum(file_sizes.values()) - baseline_bytes
