"""Test the physical plan properties that the jobs rely on at scale."""

import pytest

from tagloom import jobs
from tagloom.operators.profiles import merge_profiles
from tagloom.operators.records import DEFAULT_POLICY, with_load_commands
from tagloom.plans.serving.exports import export_records
from tagloom.plans.warehouse import Warehouse
from tagloom.sources.lines import rebalance_lines


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield get_physical_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_export_prunes_partitions_pushes_down_filters_and_shuffles_once(
    spark, awkward_data, tmp_path, plan_of
):
    snapshots_df = Warehouse(spark, awkward_data).tags("pc_tags_whole")
    repartitioned_df = snapshots_df.repartition(spark.sparkContext.defaultParallelism)
    repartitioned_df.write.partitionBy("day_id").parquet(
        str(tmp_path / "pc_tags_whole")
    )
    warehouse = Warehouse(spark, str(tmp_path))
    records_df = export_records(warehouse, "pc", "whole", "2024-03-10", DEFAULT_POLICY)
    plan = plan_of(with_load_commands(records_df, DEFAULT_POLICY))
    assert (
        "2024-03-10"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert "GreaterThan(updtime,2024-02-09)" in plan
    assert plan.count("Exchange") == 1
    assert "partial_collect_set" in plan


def test_tagging_parses_each_line_once_and_does_not_shuffle_by_key(
    spark, awkward_data, plan_of
):
    plan = plan_of(jobs.tag_actions(spark, awkward_data))
    assert plan.count("from_json") == plan.count("parseJson") == 1
    assert plan.count("BroadcastHashJoin") == 1
    assert "hashpartitioning" not in plan


def test_merge_parses_profiles_once_and_partially_aggregates_before_shuffles(
    spark, awkward_data, plan_of
):
    plan = plan_of(merge_profiles(Warehouse(spark, awkward_data).profiles()))
    assert (
        plan.count("from_json(StructField(tax,ArrayType(StructType(StructField(w,Long")
        == 1
    )
    assert plan.count("from_json(StructField(values") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in plan
    assert "partial_collect_list" in plan


def test_small_top_n_applies_limit_before_shuffle(spark, awkward_data, plan_of):
    assert "20, Partial" in plan_of(jobs.untagged_pages(spark, awkward_data))


def test_inputs_with_enough_partitions_are_not_shuffled(spark):
    lines_df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert rebalance_lines(lines_df) is lines_df


@pytest.mark.parametrize(
    "name",
    [
        "log_quality",
        "site_traffic",
        "order_attribution",
        "tag_by_url_prefix",
        "audience_overlap",
        "approx_site_overlap",
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins(spark, awkward_data, plan_of, name):
    plan = plan_of(getattr(jobs, name)(spark, awkward_data))
    assert not [
        node for node in ("Python", "Arrow", "Cartesian", "NestedLoop") if node in plan
    ]
