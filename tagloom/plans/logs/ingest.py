"""Ingestion of the raw log into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.actions import parse_log
from tagloom.plans.warehouse import SOURCE_METADATA_FILE, Warehouse
from tagloom.sinks.tables import write_days_and_quarantine
from tagloom.sources.days import ALL_DAYS, Days, build_days_df, partition_values
from tagloom.sources.lines import get_day_fingerprints

ACTION_COLUMNS = (
    "version",
    "action_type",
    "uid",
    "is_new",
    "sid",
    "session_id",
    "server_time",
    "event_day",
    "url",
    "user_agent",
    "ip",
    "tid",
    "ms",
    "ref",
    "title",
    "bfs",
)


def log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Parse the log into a Parquet table of actions, partitioned by arrival day.

    Overwrites only the partitions for the ingested ``days`` and returns their actions. Non-empty
    lines that are not JSON objects are quarantined with their raw text and a reason. Once a
    completed day is ingested into ``<data_dir>/actions``, reports read it from there instead of
    parsing the raw log, unless more files have since arrived for that day.
    """
    warehouse = Warehouse(spark, data_dir)
    out_path = warehouse.output(out_dir, "actions")
    fingerprints = get_day_fingerprints(spark, warehouse.path("action_log"), days)
    lines = warehouse.log_lines(days, numbered=True).filter("line <> ''")
    parsed = parse_log(lines, [*ACTION_COLUMNS, "fingerprint"])
    table = write_days_and_quarantine(
        parsed, out_path, build_days_df(spark, list(fingerprints))
    )
    for day in fingerprints.keys() & partition_values(out_path, "day_id"):
        (out_path / f"day_id={day}").write_note(SOURCE_METADATA_FILE, fingerprints[day])
    return days.select(table).select("line_no", "day_id", *ACTION_COLUMNS)
