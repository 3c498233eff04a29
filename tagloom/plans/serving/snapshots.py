"""Incremental upserts that keep tag snapshots current between weekly deliveries.

Each snapshot is copied into a keyed table once, and increments are merged into the copy. The
merge uses only unions and maxima, so it is idempotent and days can be applied in any order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_set,
    explode_outer,
    lit,
    sort_array,
    split,
    struct,
    transform,
)

from tagloom.functions.numbers import parse_tag_id
from tagloom.operators.records import DEFAULT_POLICY, build_app_rows, is_browser
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import SNAPSHOT_DAY
from tagloom.sinks.keyed_table import KeyedTable
from tagloom.sources.days import Days
from tagloom.sources.lines import rebalance_lines

_OUTCOME_EXPR = "if(in_base, if(changed, 'updated', 'kept'), 'inserted') AS outcome"


def pc_tags_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    last_day: str | None = None,
) -> DataFrame:
    """Upsert later increments, up to ``last_day``, into the browser snapshot of ``day``.

    No expiry is applied. ``outcome`` indicates whether a browser was kept, inserted or updated.
    """
    warehouse = Warehouse(spark, data_dir)
    table = KeyedTable(warehouse.output(out_dir, "pc_tags_current"), ["uid"])
    base, changes = map(
        _browser_rows, _read_base_and_changes(warehouse, "pc", day, last_day)
    )
    _upsert_changes(table, day, base, changes, _merge_browser_rows)
    tags_expr = "array_join(cast(tag_ids AS array<string>), ',') AS tags"
    return table.read().selectExpr("uid", tags_expr, "updtime", _OUTCOME_EXPR)


def app_tags_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    last_day: str | None = None,
) -> DataFrame:
    """Upsert each device's latest tag list from the snapshot of ``day`` and later increments.

    Ties on date are broken by preferring an increment to the snapshot, then the greater tag list.
    Increments carry no credit, so a device keeps its maximum credit from the snapshot.
    """
    warehouse = Warehouse(spark, data_dir)
    table = KeyedTable(warehouse.output(out_dir, "app_tags_current"), ["zuid"])
    base, changes = _read_base_and_changes(warehouse, "app", day, last_day)
    changes = changes.withColumn("credit", lit(None).cast("int"))
    _upsert_changes(
        table, day, _device_rows(base), _device_rows(changes), _get_latest_device_rows
    )
    return table.read().selectExpr("zuid", "tags", "updtime", "credit", _OUTCOME_EXPR)


def _read_base_and_changes(
    warehouse: Warehouse, channel: str, day: str, last_day: str | None
) -> tuple[DataFrame, DataFrame]:
    base = rebalance_lines(warehouse.tags(f"{channel}_tags_whole", Days.only(day)))
    changes = warehouse.tags(f"{channel}_tags_incr", Days.after(day, last_day))
    return (
        base.selectExpr("*", "true AS in_base", "false AS changed"),
        changes.selectExpr(
            "*", "date(day_id) AS updtime", "false AS in_base", "true AS changed"
        ),
    )


def _upsert_changes(
    table: KeyedTable,
    day: str,
    base: DataFrame,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    if not table.exists:
        table.merge(base, merge_fn, {"snapshot": day})
    elif table.progress["snapshot"] != day:
        raise ValueError(
            f"{table.folder.path} holds the snapshot of {table.progress['snapshot']}"
        )
    table.merge(merge_fn(changes), merge_fn)


def _browser_rows(pc_tags: DataFrame) -> DataFrame:
    tag_ids = transform(split("tags", ","), parse_tag_id).alias("tag_ids")
    return pc_tags.filter(is_browser()).select(
        "uid", tag_ids, "updtime", "in_base", "changed"
    )


def _merge_browser_rows(rows: DataFrame) -> DataFrame:
    exploded_tags = rows.withColumn("tag_id", explode_outer("tag_ids")).dropna(
        subset="tag_id"
    )
    return exploded_tags.groupBy("uid").agg(
        sort_array(collect_set("tag_id")).alias("tag_ids"),
        F.max("updtime").alias("updtime"),
        bool_or("in_base").alias("in_base"),
        bool_or("changed").alias("changed"),
    )


def _device_rows(app_tags: DataFrame) -> DataFrame:
    return build_app_rows(app_tags, DEFAULT_POLICY).selectExpr(
        "zuid", "updtime", "changed", "store_value AS tags", "credit", "in_base"
    )


def _get_latest_device_rows(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("zuid").agg(
        F.max(struct("updtime", "changed", "tags")).alias("winner"),
        F.max("credit").alias("credit"),
        bool_or("in_base").alias("in_base"),
    )
    return latest.select("zuid", "winner.*", "credit", "in_base")
