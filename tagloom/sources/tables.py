"""Parquet sources: app device and browser tag tables, and serving store tables."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.sources.days import ALL_DAYS, Days

TAG_SCHEMAS = {
    "app_tags_incr": "zuid string, tags array<string>, day_id string",
    "app_tags_whole": "zuid string, tags array<string>, updtime date, credit int, day_id string",
    "pc_tags_incr": "uid string, tags string, day_id string",
    "pc_tags_whole": "uid string, tags string, updtime date, day_id string",
}

STORE_SCHEMAS = {
    "serving_sites": (
        "line_no bigint, serving_site string, channel string, partition_id int, address string"
    ),
    "store_dump": (
        "line_no bigint, serving_site string, partition_id int,"
        " store_key string, store_value string, ttl_seconds bigint"
    ),
}


def read_tag_table(
    spark: SparkSession, path: str, dataset: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Read the given days of a tag table. ``day_id`` may be a partition or a data column."""
    return days.select(spark.read.schema(TAG_SCHEMAS[dataset]).parquet(path))
