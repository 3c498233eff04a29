"""Writers for structured outputs: Parquet tables, quarantine tables and small reports."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tagloom.folders import Folder
from tagloom.sinks.publish import staged_overwrite, staged_overwrite_days

log = logging.getLogger(__name__)


def write_table(
    df: DataFrame, out: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``out`` with ``df`` and return the written table."""
    with staged_overwrite(out) as staging:
        df.write.partitionBy(*partition_by).parquet(staging.path)
    return _read_back(df, out)


def write_table_days(df: DataFrame, out: Folder, days_df: DataFrame) -> DataFrame:
    """Overwrite the partitions of ``out`` listed in ``days_df`` and return the full table."""
    with staged_overwrite_days(out, days_df) as staging:
        df.write.partitionBy(*days_df.columns).parquet(staging.path)
    return _read_back(df, out)


def quarantine_folder(out: Folder) -> Folder:
    """Return the directory for input records rejected by the job that writes ``out``."""
    return out.beside("_quarantine")


def write_quarantine(
    rejected_df: DataFrame, out: Folder, days_df: DataFrame | None = None
) -> None:
    """Overwrite the quarantine table for ``out``, either fully or for the days in ``days_df``."""
    # Rejected records are sparse and spread across all tasks, so rebalance to avoid small files.
    if days_df is None:
        write_table(rejected_df.hint("rebalance"), quarantine_folder(out))
    else:
        write_table_days(
            rejected_df.hint("rebalance", *days_df.columns),
            quarantine_folder(out),
            days_df,
        )


def write_days_and_quarantine(
    df: DataFrame, out: Folder, days_df: DataFrame
) -> DataFrame:
    """Write like ``write_table_days``, but quarantine rows with a non-null ``reason``.

    A single write produces both outputs, so ``df`` is computed once without being persisted. The
    trade-off is that both outputs contain all columns.
    """
    with (
        staged_overwrite_days(out, days_df) as table,
        staged_overwrite_days(quarantine_folder(out), days_df) as quarantine,
    ):
        combined_dir = table.beside("_unsorted")
        flagged_df = df.selectExpr("*", "reason IS NOT NULL AS rejected")
        flagged_df.write.partitionBy("rejected", *days_df.columns).parquet(
            combined_dir.path
        )
        for partition, staging in (
            ("rejected=false", table),
            ("rejected=true", quarantine),
        ):
            (combined_dir / partition).write_note("_SUCCESS")
            (combined_dir / partition).move_to(staging)
    return _read_back(df, out)


def write_report(metrics: Mapping, out: Folder) -> None:
    """Log a job's metrics and write them to ``report.json`` in ``parent/_reports/name``."""
    report_json = json.dumps(metrics, indent=2)
    log.info("%s: %s", out.path, report_json)
    out.beside("_reports").write_note("report.json", report_json)


def _read_back(df: DataFrame, out: Folder) -> DataFrame:
    quoted_columns = ["`{}`".format(name.replace("`", "``")) for name in df.columns]
    return out.spark.read.schema(df.schema).parquet(out.path).select(*quoted_columns)
