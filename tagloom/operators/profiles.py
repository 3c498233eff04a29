"""Build and merge typed profiles.

Profiles are aggregated in two stages: by user and id, then by user. Both stages aggregate map-side
before the shuffle and collect only distinct values, so a user's aggregation state is bounded by the
final profile, regardless of the number of input rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

PROFILE_SCHEMA = (
    "uid string, ids array<string>,"
    " entries array<struct<w: bigint, id: string, advs: array<string>>>"
)

_MERGED_ENTRIES_EXPR = """sort_array(map_entries(map_zip_with(
    map_from_arrays(old.entries.id, old.entries),
    map_from_arrays(new.entries.id, new.entries),
    (id, a, b) -> CASE WHEN a IS NULL OR b IS NULL THEN coalesce(a, b) ELSE named_struct(
        'w', a.w + b.w, 'id', id, 'advs', sort_array(array_union(a.advs, b.advs))) END))).value"""


def explode_entries(profiles: DataFrame) -> DataFrame:
    """Explode to one row per entry: 1-based ``entry_no``, ``rule_id``, ``weight`` and ``advs``."""
    other_cols = [name for name in profiles.columns if name not in ("ids", "entries")]
    return profiles.select(
        *other_cols, posexplode("entries").alias("position", "entry")
    ).selectExpr(
        *other_cols,
        "position + 1 AS entry_no",
        "entry.id AS rule_id",
        "entry.w AS weight",
        "entry.advs AS advs",
    )


def sum_entries(
    entries: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and ``rule_id``, summing weights and collecting sorted, distinct advs.

    Extra ``aggregates`` see one row per adv; ``is_first_row`` is true for one row of each entry.
    """
    per_adv = entries.select("*", posexplode_outer("advs").alias("adv_no", "adv"))
    per_adv = per_adv.selectExpr("*", "coalesce(adv_no, 0) = 0 AS is_first_row")
    return per_adv.groupBy(*keys, "rule_id").agg(
        expr("sum(if(is_first_row, weight, 0)) AS weight"),
        sort_array(collect_set("adv")).alias("advs"),
        *aggregates,
    )


def build_profiles(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one profile per ``keys`` from entries with one row per id.

    A null ``rule_id`` retains the user without adding an entry.
    """
    profiles = entries.groupBy(*keys).agg(_sorted_entries().alias("entries"))
    return profiles.select(*keys, col("entries.id").alias("ids"), "entries")


def merge_profiles(profiles: DataFrame, tally: str | None = None) -> DataFrame:
    """Merge profiles by uid, summing weights and taking the union of id lists and of advs.

    The merge is associative and commutative, and keeps users without entries. The optional
    integer column named by ``tally`` is summed per uid.
    """
    # The id list and tally aggregate just like an entry's advs and weight. Encode them as a
    # sentinel entry with a null id so that the profiles are read and shuffled only once.
    sentinel = struct(
        (col(tally) if tally else lit(0)).cast("bigint").alias("w"),
        lit(None).cast("string").alias("id"),
        col("ids").alias("advs"),
    )
    with_sentinel = profiles.select(
        "uid", array_append("entries", sentinel).alias("entries")
    )
    merged = (
        sum_entries(explode_entries(with_sentinel), ["uid"])
        .groupBy("uid")
        .agg(
            expr("any_value(advs) FILTER (WHERE rule_id IS NULL) AS ids"),
            _sorted_entries().alias("entries"),
            expr("any_value(weight) FILTER (WHERE rule_id IS NULL) AS tally"),
        )
    )
    return merged.withColumnRenamed("tally", tally) if tally else merged.drop("tally")


def merge_profile_sets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two already merged DataFrames, with the same semantics as ``merge_profiles``.

    Uses a single join on uid, so a bucketed side is not shuffled, and entries are unpacked only
    for users present on both sides.
    """
    merge_exprs = {
        "ids": "sort_array(array_union(old.ids, new.ids))",
        "entries": _MERGED_ENTRIES_EXPR,
    }
    joined = old.alias("old").join(new.alias("new"), "uid", "full")
    is_unmatched = "old.ids IS NULL OR new.ids IS NULL"
    return joined.selectExpr(
        "uid",
        *[
            f"if({is_unmatched}, coalesce(old.{name}, new.{name}), {sql}) AS {name}"
            for name, sql in merge_exprs.items()
        ],
    )


def _sorted_entries() -> Column:
    sorted_by_id = expr(
        "sort_array(collect_list(struct(rule_id, weight, advs)) FILTER (WHERE rule_id IS NOT NULL))"
    )
    entries = transform(
        sorted_by_id, lambda row: struct(row.weight, row.rule_id, row.advs)
    )
    return entries.cast("array<struct<w: bigint, id: string, advs: array<string>>>")
