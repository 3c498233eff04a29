"""Data quality reports for the log collectors and trackers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    lit,
    map_entries,
    to_date,
    transform,
)

from tagloom.functions import json_values
from tagloom.operators.actions import parse_actions, parse_log
from tagloom.operators.lookup import Lookup
from tagloom.plans.warehouse import Warehouse
from tagloom.workspace import materialize

_JSON_OBJECT_SCHEMA = "map<string, variant>"
_LINE_COUNTS = {
    "lines": "true",
    "empty_lines": "reason = 'empty'",
    "actions": "reason IS NULL",
    "malformed": "reason <> 'empty'",
    "blank_uid": "reason IS NULL AND uid = ''",
    "untimed": "reason IS NULL AND event_day IS NULL",
    "late": "reason IS NULL AND event_day < to_date(day_id)",
}


def log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each arrival day's empty, malformed, anonymous, untimed, late and redelivered lines.

    Among actions with identical text, one from the earliest day is treated as the original. Each
    duplicate counts as redelivered on its own arrival day.
    """
    parsed = parse_log(
        Warehouse(spark, data_dir).log_lines(), ["uid", "event_day", "fingerprint"]
    )
    lines = parsed.withColumn("action", expr("if(reason IS NULL, fingerprint, NULL)"))
    # Grouping sets compute the daily counts and each action's first day in a single pass.
    per_day_or_action = (
        lines.withColumn("day", to_date("day_id"))
        .groupingSets([["day"], ["action"]], "day", "action")
        .agg(
            F.min(to_date("day_id")).alias("first_day"),
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _LINE_COUNTS.items()
            ],
        )
    )
    per_day = per_day_or_action.groupBy("first_day").agg(
        count("action").alias("originals"),
        *[
            expr(f"sum({name}) FILTER (WHERE day IS NOT NULL) AS {name}")
            for name in _LINE_COUNTS
        ],
    )
    return per_day.selectExpr(
        "string(first_day) AS day_id",
        *_LINE_COUNTS,
        "actions - originals AS redelivered",
    )


def log_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types sent by each tracker version.

    Fields nested in ``others`` are listed as ``others.NAME``. ``share`` is the fraction of the
    version's actions that have the field with that type, so a share below 1 suggests schema drift.
    """
    lines = Warehouse(spark, data_dir).log_lines().withColumn("text", col("line"))
    top_level = from_json("text", _JSON_OBJECT_SCHEMA)
    nested = from_json("text", f"others {_JSON_OBJECT_SCHEMA}")["others"]
    schema = array_union(_typed_fields(top_level, ""), _typed_fields(nested, "others."))
    actions = parse_actions(lines, ["version", "text"])
    schemas = materialize(actions.groupBy("version", schema.alias("shape")).count())
    totals = Lookup(
        schemas.groupBy("version").agg(F.sum("count").alias("total")), ["version"]
    )
    field_counts = (
        schemas.select("version", "count", explode("shape").alias("typed_field"))
        .groupBy("version", "typed_field")
        .agg(F.sum("count").alias("actions"))
    )
    return totals.join(field_counts).selectExpr(
        "version",
        "split(typed_field, ':', 2)[1] AS field",
        "split(typed_field, ':', 2)[0] AS json_type",
        "actions",
        "actions / total AS share",
    )


def _typed_fields(json_object: Column, prefix: str) -> Column:
    """Return an array of ``<json type>:<prefix><name>`` strings, one per field of a JSON object."""
    separator = lit(f":{prefix}")
    typed_fields = transform(
        map_entries(json_object),
        lambda entry: concat(
            json_values.json_type(entry["value"]), separator, entry["key"]
        ),
    )
    return coalesce(typed_fields, array())
