"""Inspect stored profile text: flatten its entries into a table and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    expr,
    isnotnull,
    isnull,
    when,
)

from tagloom.operators import profile_text
from tagloom.operators.lookup import Lookup
from tagloom.operators.profiles import explode_entries
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.tables import write_quarantine, write_table
from tagloom.workspace import materialize, run_concurrently

_LINE_CHECKS = {
    "no_entries": "size(entries) = 0",
    "ids_differ": "sort_array(array_distinct(ids)) <> sort_array(array_distinct(entries.id))",
    "id_twice": "size(array_distinct(entries.id)) < size(entries)",
    "adv_twice": "exists(entries.advs, advs -> size(array_distinct(advs)) < size(advs))",
}


def profile_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the stored profiles into a Parquet table with one row per entry, without merging.

    Invalid lines are quarantined with a reason.
    """
    data = Warehouse(spark, data_dir)
    out = data.output(out_dir, "profile_entries")
    lines = data.profile_lines(numbered=True)
    entries = explode_entries(profile_text.parse_valid_profiles(lines)).select(
        "origin", "line_no", "entry_no", "day_id", "uid", "rule_id", "weight", "advs"
    )
    table, _ = run_concurrently(
        spark,
        lambda: write_table(entries, out),
        lambda: write_quarantine(profile_text.get_invalid_lines(lines), out),
    )
    return table


def profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data quality issues in each stored profile line, before merging.

    Invalid lines report their parse error. Valid lines are checked for ``no_entries``, an id list
    that does not match the entries (``ids_differ``), duplicates (``id_twice``, ``adv_twice``), and
    a uid shared with another valid line in the same profile set (``uid_twice``).
    """
    parsed = profile_text.parse_lines(
        Warehouse(spark, data_dir).profile_lines(numbered=True)
    )
    parse_error = when(isnull("entries"), profile_text.fault())
    violations = [
        when(expr(condition), finding) for finding, condition in _LINE_CHECKS.items()
    ]
    checked = materialize(
        parsed.select(
            "origin",
            "line_no",
            "uid",
            coalesce("day_id", "origin").alias("profile_set"),
            isnotnull("entries").alias("is_sound"),
            array_compact(array(parse_error, *violations)).alias("findings"),
        )
    )
    valid_lines = checked.filter("is_sound")
    keys = ["profile_set", "uid"]
    duplicate_keys = Lookup(
        valid_lines.groupBy(*keys).count().filter("count > 1"), keys
    )
    duplicate_lines = duplicate_keys.join(valid_lines, "left_semi", stored=True)
    return checked.selectExpr(
        "origin", "line_no", "explode(findings) AS finding"
    ).unionByName(
        duplicate_lines.selectExpr("origin", "line_no", "'uid_twice' AS finding")
    )
