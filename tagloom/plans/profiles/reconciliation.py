"""Verify that a merge did not lose or duplicate data, before the daily profiles are deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tagloom.operators import profile_text
from tagloom.plans.profiles.stored import read_profile_sets
from tagloom.plans.profiles.whole import write_merged
from tagloom.plans.warehouse import Warehouse
from tagloom.sources.lines import rebalance_lines

# Flatten a profile into fact rows: one for the profile itself, one per listed id, one per entry
# with its weight, and one per adv of each entry.
_FACTS_EXPR = """inline(concat(
    array(struct('entry' AS kind, string(NULL) AS rule_id, '' AS adv, 0L AS weight)),
    transform(ids, id -> struct('listed' AS kind, id AS rule_id, '' AS adv, 0L AS weight)),
    transform(entries, e -> struct('entry' AS kind, e.id AS rule_id, '' AS adv, e.w AS weight)),
    flatten(transform(entries, e -> transform(e.advs,
        site -> struct('adv' AS kind, e.id AS rule_id, site AS adv, 0L AS weight))))))"""


def merge_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    merged_dir: str | None = None,
) -> DataFrame:
    """Reconcile the stored profiles against a merged whole profile per user, and report by id.

    ``merged_dir`` is the output of an earlier merge; if omitted, the profiles are merged first. It
    must contain each entry, adv and listed id from a user's inputs exactly once, with summed
    weights, and nothing else. An id is ``balanced`` if it has no ``differing_users``. The row with
    a null id counts the profiles themselves, so missing users are detected even without entries.
    """
    data = Warehouse(spark, data_dir)
    paths = [data.path("whole_profiles"), data.path("daily_profiles")]
    inputs = rebalance_lines(read_profile_sets(spark, paths))
    if merged_dir is None:
        out = data.output(out_dir, "whole_profiles")
        write_merged(inputs, out)
        merged_dir = out.path
    merged = read_profile_sets(spark, [merged_dir]).withColumn("is_output", lit(True))
    combined = inputs.withColumn("is_output", lit(False)).unionByName(merged)
    facts = (
        profile_text.filter_valid(profile_text.parse_fields(combined))
        .selectExpr("uid", "is_output", _FACTS_EXPR)
        .groupBy("uid", "rule_id", "kind", "adv")
        .agg(
            expr("count_if(NOT is_output) AS inputs"),
            expr("count_if(is_output) AS outputs"),
            expr("sum(if(is_output, 0, weight)) AS weight_in"),
            expr("sum(if(is_output, weight, 0)) AS weight_out"),
        )
    )
    is_mismatch = "outputs <> least(inputs, 1) OR weight_in <> weight_out"
    totals = facts.groupBy("rule_id").agg(
        expr("sum(if(kind = 'entry', inputs, 0)) AS input_entries"),
        expr("sum(if(kind = 'entry', outputs, 0)) AS merged_entries"),
        expr("sum(weight_in) AS input_weight"),
        expr("sum(weight_out) AS merged_weight"),
        expr(f"count(DISTINCT if({is_mismatch}, uid, NULL)) AS differing_users"),
    )
    return totals.withColumn("balanced", col("differing_users") == 0)
