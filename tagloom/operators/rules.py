"""Parsers for the two tab-separated rule files: private advertiser rules and public dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, split

from tagloom.functions.columns import evaluate_once
from tagloom.functions.text import trim_whitespace


def parse_rule_versions(lines: DataFrame) -> DataFrame:
    """Return ``match_key``, ``rule_id`` and ``line_no`` for each rule line with a non-empty id."""
    return (
        _fields(lines)
        .selectExpr("fields[0] AS match_key", "get(fields, 1) AS rule_id", "line_no")
        .filter("rule_id <> ''")
    )


def get_latest_rules(lines: DataFrame) -> DataFrame:
    """Return the latest rule per page by line number; ``overridden`` counts earlier versions."""
    return (
        parse_rule_versions(lines)
        .groupBy("match_key")
        .agg(
            max_by("rule_id", "line_no").alias("rule_id"),
            F.max("line_no").alias("line_no"),
            (count("*") - 1).alias("overridden"),
        )
    )


def parse_dictionary_pairs(lines: DataFrame) -> DataFrame:
    """Return distinct ``match_key`` and ``group_id`` pairs, decoding + in keys as a space."""
    return (
        _fields(lines)
        .selectExpr(
            "replace(fields[0], '+', ' ') AS match_key",
            "explode(slice(fields, 2, size(fields))) AS group_id",
        )
        .distinct()
    )


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "fields", evaluate_once(split(trim_whitespace("line"), "\t"))
    )
