"""Parquet datasets bucketed by a join key to avoid shuffling them in joins.

Spark reads bucketing metadata only from its catalog. Each directory therefore stores its own bucket
count and is temporarily registered as an external table while it is written or opened.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tagloom.folders import Folder

_BUCKETS_METADATA_FILE = "_buckets"
_BUCKET_SPEC_CLASS = "org.apache.spark.sql.catalyst.catalog.BucketSpec"


def write_bucketed(df: DataFrame, folder: Folder, key: str, num_buckets: int) -> None:
    """Write a new bucketed dataset, with one file per bucket if ``df`` is partitioned to match."""
    save_bucketed(df.write.bucketBy(num_buckets, key).sortBy(key), folder)
    folder.write_note(_BUCKETS_METADATA_FILE, str(num_buckets))


def save_bucketed(writer: DataFrameWriter, folder: Folder) -> None:
    """Save to a new directory using a writer already configured with ``bucketBy``."""
    with _temp_external_table(folder.spark) as name:
        writer.format("parquet").option("path", folder.uri).saveAsTable(name)


def read_bucket_count(folder: Folder) -> int:
    return int(folder.read_note(_BUCKETS_METADATA_FILE))


def read_bucketed(folder: Folder, schema: str, key: str) -> DataFrame:
    location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_external_table(folder.spark) as name:
        folder.spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key})"
            f" INTO {read_bucket_count(folder)} BUCKETS LOCATION '{location}'"
        )
        return folder.spark.table(name)


def as_bucketed(scan_df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Attach a bucket spec to a plain Parquet scan of files that were written with ``bucketBy``.

    A catalog table maps to one entire directory. To read a subset of directories, the bucket spec
    must be set directly on the scan's relation.
    """
    spark = scan_df.sparkSession
    jvm_session = spark._jsparkSession
    to_seq = spark._jvm.PythonUtils.toSeq
    bucket_spec = getattr(spark._jvm, _BUCKET_SPEC_CLASS)(
        num_buckets, to_seq([key]), to_seq([])
    )
    relation = scan_df._jdf.queryExecution().analyzed().relation()
    bucketed_relation = relation.copy(
        relation.location(),
        relation.partitionSchema(),
        relation.dataSchema(),
        spark._jvm.scala.Some(bucket_spec),
        relation.fileFormat(),
        relation.options(),
        jvm_session,
    )
    return DataFrame(jvm_session.baseRelationToDataFrame(bucketed_relation), spark)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External table files are preserved."""
    name = f"tagloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
