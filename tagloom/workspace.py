"""Intermediate results and default outputs, stored in the cluster's shared checkpoint folder."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tagloom.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = Lock()


def shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder, which all executors can access and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local-mode session falls back
    to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tagloom-"))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def unique_name() -> str:
    """Return a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> Folder:
    """Return ``out_dir`` if given, otherwise a new folder for the job under the shared folder."""
    if out_dir is not None:
        return Folder(spark, out_dir)
    return shared_folder(spark) / "tagloom" / unique_name() / job_name


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss.

    Upstream shuffle files are cleaned up immediately rather than at the next garbage collection.
    """
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return _reset_inflated_size_estimate(checkpointed_df)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``rows`` and delete the files on exit. The result must not be read afterwards."""
    checkpointed_df = materialize(rows)
    try:
        yield checkpointed_df
    finally:
        release(checkpointed_df)


def release(checkpointed_df: DataFrame) -> None:
    """Delete the checkpoint files of a ``materialize`` result, which must not be read again."""
    checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    Folder(checkpointed_df.sparkSession, checkpoint_path).discard()


def _reset_inflated_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Reset an inflated plan size estimate, which iterative joins would keep multiplying."""
    plan = checkpointed_df._jdf.logicalPlan()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed_df
    spark = checkpointed_df.sparkSession
    jdf = spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False)
    return DataFrame(jdf, spark)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect small aggregate metrics, as JSON values, in the same pass."""
    observed_df = rows.observe(
        "figures", *[metric.alias(name) for name, metric in metrics.items()]
    )
    checkpointed_df = materialize(observed_df)
    # An Observation object would wait on the listener bus, which may drop events, and in Spark 4.1
    # it leaves the session unserializable, which breaks every fitted model with a summary.
    metrics_row = observed_df._jdf.queryExecution().observedMetrics().apply("figures")
    return checkpointed_df, json.loads(metrics_row.json())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
