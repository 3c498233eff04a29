"""A day-partitioned Parquet table with exactly-once appends for streaming micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tagloom.folders import Folder


class BatchTable:
    """Stores rows under ``<day column>=<day>/batch=<id>``, so replaying a batch is idempotent."""

    def __init__(self, folder: Folder, schema: str, day_column: str):
        self.folder = folder
        self.schema = schema
        self.day_column = day_column

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.hint("rebalance", self.day_column).withColumn(
            "batch", lit(batch_id)
        )
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.day_column, "batch").parquet(self.folder.path)

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, batch bigint")
        df = self.folder.spark.read.schema(schema).parquet(self.folder.path)
        return df.select(*schema.names).drop("batch")
