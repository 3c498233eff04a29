"""Selection of users for campaigns and of top tags for compact serving values."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr

from tagloom.operators.lookup import Lookup
from tagloom.operators.profiles import explode_entries
from tagloom.operators.ranking import rank_within_groups, top_n_per_group
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.text import write_lists
from tagloom.workspace import materialize


@dataclass(frozen=True)
class Segment:
    """A campaign segment definition.

    Members have all ``required`` ids, at least one of the ``alternatives`` (if any are given) and
    no ``excluded`` ids.
    """

    name: str
    required: Sequence[str] = ()
    alternatives: Sequence[str] = ()
    excluded: Sequence[str] = ()

    def __post_init__(self):
        if not self.required and not self.alternatives:
            raise ValueError(
                f"segment {self.name!r} names no required or alternative id"
            )


STANDARD_SEGMENTS = (
    Segment("cross_sell", required=["1"], alternatives=["2", "3"], excluded=["25"]),
    Segment("core", required=["1", "25"]),
    Segment("prospects", alternatives=["4", "5", "6"], excluded=["1", "2"]),
)


def segment_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segments: Sequence[Segment] = STANDARD_SEGMENTS,
) -> DataFrame:
    """Select the members of each campaign segment and write one list per segment.

    ``weight`` sums a member's weights for the segment's required and alternative ids. The
    definitions are joined as a lookup table, so the profiles are scanned once for all segments.
    """
    warehouse = Warehouse(spark, data_dir)
    terms = Lookup(_build_segment_terms(spark, segments), ["rule_id"])
    matches = (
        terms.join(explode_entries(warehouse.user_profiles()))
        .groupBy("segment", "uid", "required_ids", "needs_alternative")
        .agg(
            F.sum("weight").alias("weight"),
            expr("count(DISTINCT if(is_required, rule_id, NULL)) AS required_held"),
            bool_or("is_alternative").alias("has_alternative"),
            bool_or("is_excluded").alias("has_excluded"),
        )
    )
    members = matches.filter(
        "required_held = required_ids AND has_alternative = needs_alternative AND NOT has_excluded"
    )
    members = materialize(members.select("segment", "uid", "weight"))
    write_lists(members, "segment", warehouse.output(out_dir, "segments"))
    return members


def user_top_tags(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return each user's ``top_n`` tags by weight and their share of the user's positive weight."""
    positive_tags = Warehouse(spark, data_dir).holdings().filter("weight > 0")
    # Weights are pre-aggregated, so a window partition has one row per id even for heavy users.
    total_weight = F.sum("weight").over(Window.partitionBy("uid"))
    shares = positive_tags.withColumn("share", col("weight") / total_weight)
    top_tags = top_n_per_group(shares, ["uid"], [desc("weight"), "rule_id"], top_n)
    return top_tags.select("uid", "place", "rule_id", "weight", "share")


def audience_top_users(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Select the top ``1 / one_in`` of each audience by weight, rounded up, for small budgets."""
    positive_tags = Warehouse(spark, data_dir).holdings().filter("weight > 0")
    ranked = rank_within_groups(positive_tags, ["rule_id"], [desc("weight"), "uid"])
    return ranked.filter((col("place") - 1) * one_in < col("group_size")).selectExpr(
        "rule_id", "uid", "place", "weight", "group_size AS audience_size"
    )


def _build_segment_terms(spark: SparkSession, segments: Sequence[Segment]) -> DataFrame:
    """Build a DataFrame with one row per segment and referenced id."""
    if not segments or len({segment.name for segment in segments}) < len(segments):
        raise ValueError("expected one or more segments with different names")
    terms = [
        {
            "segment": segment.name,
            "required_ids": len(set(segment.required)),
            "needs_alternative": bool(segment.alternatives),
            "rule_id": rule_id,
            "is_required": rule_id in segment.required,
            "is_alternative": rule_id in segment.alternatives,
            "is_excluded": rule_id in segment.excluded,
        }
        for segment in segments
        for rule_id in sorted(
            {*segment.required, *segment.alternatives, *segment.excluded}
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(terms))
