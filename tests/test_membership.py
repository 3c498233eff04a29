"""Tests for the Bloom prefilter: no false negatives, few false positives, no probe-side shuffle."""

import pytest
from pyspark.sql.functions import col

from tagloom.operators import membership
from tagloom.operators.membership import bloom_prefilter


def collect_filtered_ids(spark) -> set[int]:
    df = spark.range(50_000).selectExpr("id", "0 AS page", "0 AS words", "0 AS slot")
    filtered_df = bloom_prefilter(df, col("id"), spark.range(0, 50_000, 10), 5000)
    assert filtered_df.columns == df.columns
    return {row.id for row in filtered_df.collect()}


def test_bloom_filter_has_low_false_positive_rate(spark, without_broadcasts):
    filtered_ids = collect_filtered_ids(spark)
    assert filtered_ids >= set(range(0, 50_000, 10)) and len(filtered_ids) < 5450


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(membership, "_MAX_PAGES", 6)
    assert collect_filtered_ids(spark) > set(range(0, 50_000, 10))


def test_only_build_side_is_shuffled(spark, without_broadcasts, capsys):
    bloom_prefilter(spark.range(100), col("id"), spark.range(10), 10).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("hashpartitioning(page")
        == 1
    )


def test_empty_build_side_returns_no_rows(spark):
    assert bloom_prefilter(spark.range(100), col("id"), spark.range(0), 0).isEmpty()


def test_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        bloom_prefilter(spark.range(9), col("id").cast("int"), spark.range(9), 9)
