"""Profile merges shuffle each input line once and do not shuffle stored rows.

All input lines are synthetic, and some are deliberately corrupted.
"""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tagloom import jobs
from tagloom.folders import Folder
from tagloom.operators.profile_text import parse_valid_profiles
from tagloom.operators.profiles import merge_profiles
from tagloom.plans.profiles.gathering import partition_lines_by_user
from tagloom.plans.profiles.whole import run_whole
from tagloom.sinks.keyed_table import TOMBSTONE_COLUMN, Bucketing, KeyedTable
from tagloom.sources.days import Days
from tests.builders import profile, quarantine, tax, write_text
from tests.comparison import assert_matches_reference, collect_rows
from tests.shuffles import measure_shuffle_bytes

DAY, NEXT_DAY = "2024-02-16", "2024-02-17"
MALFORMED_LINES = [None, "", "cut", 'ann\x011\x01{"tax":[{"w":1']


def generate_profile_lines(users, num_entries: int) -> list[str]:
    rng = random.Random(num_entries)

    def make_entry(rule_id: int) -> tuple:
        return rng.randrange(99), str(rule_id), [f"site{rng.randrange(99)}"]

    return [
        profile(f"u{user}", *map(make_entry, rng.sample(range(99), num_entries)))
        for user in users
    ]


@pytest.fixture
def crowd(datasets) -> tuple[str, int]:
    """Return a skewed dataset's directory and text size; one user has a third of the daily lines."""
    whole = generate_profile_lines(range(3000), 20)
    daily = generate_profile_lines([*range(1000, 5000), *[7] * 2000], 3)
    data_dir = datasets(
        whole_profiles=whole, daily_profiles=[(DAY, line) for line in daily]
    )
    return data_dir, sum(map(len, whole + daily))


@pytest.fixture(params=[0, 2000], ids=["as hot users", "among many"])
def odd_data(request, datasets) -> str:
    """Create a dataset with edge-case lines, whose users become hot keys when the input is small."""
    with_duplicates = profile("ann", (1, "1", ["b"]), (2, "1", ["a", "a"]))
    whole = [
        with_duplicates,
        profile("", (-1, "2", [])),
        profile("bob"),
        *MALFORMED_LINES,
    ]
    daily = [
        with_duplicates,
        with_duplicates,
        profile("", (1, "2", [])),
        profile("cy"),
        *MALFORMED_LINES,
    ]
    filler_lines = generate_profile_lines(range(request.param), 3)
    return datasets(
        whole_profiles=whole + filler_lines,
        daily_profiles=[(DAY, line) for line in daily + filler_lines],
    )


def test_stream_shuffles_less_than_half_of_input_size(
    spark, crowd, out, without_broadcasts
):
    data_dir, input_bytes = crowd
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: jobs.stream_whole_profile(spark, data_dir, str(out))
    )
    assert shuffle_bytes < input_bytes / 2
    assert_matches_reference(
        jobs.stream_whole_profile(spark, data_dir, str(out)),
        "stream_whole_profile",
        data_dir,
    )


def test_stream_aggregates_edge_case_lines(spark, odd_data, out):
    merged_df = jobs.stream_whole_profile(spark, odd_data, str(out))
    assert collect_rows(merged_df.filter("uid IS NULL OR uid < 'u'")) == [
        ("", "2", tax((0, "2", [])), 1),
        ("ann", "1", tax((9, "1", ["a", "b"])), 2),
        ("bob", "", tax(), 0),
        ("cy", "", tax(), 1),
    ]
    assert quarantine(spark, out).count() == 2 * len(MALFORMED_LINES)


def test_upsert_shuffles_less_than_half_of_input_size(
    spark, crowd, out, without_broadcasts
):
    data_dir, input_bytes = crowd
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: jobs.whole_profile_upsert(spark, data_dir, str(out))
    )
    assert shuffle_bytes < input_bytes / 2
    assert_matches_reference(
        jobs.whole_profile_upsert(spark, data_dir, str(out)),
        "whole_profile_upsert",
        data_dir,
    )


def test_upsert_aggregates_edge_case_lines(spark, odd_data, out):
    merged_df = jobs.whole_profile_upsert(spark, odd_data, str(out))
    assert collect_rows(merged_df.filter("uid IS NULL OR uid < 'u'")) == [
        ("", "2", 0, [], DAY),
        ("ann", "1", 9, ["a", "b"], DAY),
    ]
    assert quarantine(spark, out).count() == 2 * len(MALFORMED_LINES)


def test_late_arriving_day_rewrites_only_affected_entries(spark, datasets, out):
    data_dir = datasets(
        whole_profiles=[profile("ann", (1, "1", ["a"]), (1, "2", ["a"]))],
        daily_profiles=[
            (day, profile("ann", (2, "2", ["b"]))) for day in (DAY, NEXT_DAY)
        ],
    )
    for day in (NEXT_DAY, DAY):
        jobs.whole_profile_upsert(spark, data_dir, str(out), Days.only(day))
    latest_part = max(out.glob("bucket=*/part-*"), key=lambda part: part.name)
    written_rows = collect_rows(
        spark.read.parquet(str(latest_part)), "rule_id", "weight", "last_day"
    )
    assert written_rows == [("2", 5, NEXT_DAY)]


def test_batch_merge_shuffles_less_than_half_of_input_size(spark, tmp_path, out):
    lines = generate_profile_lines(range(3000), 20) + generate_profile_lines(
        [*range(1000, 5000), *[7] * 2000], 3
    )
    num_files = spark.sparkContext.defaultParallelism
    for i in range(num_files):
        write_text(tmp_path / "in" / f"{i}.gz", lines[i::num_files])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: run_whole(spark, [str(tmp_path / "in")], str(out))
    )
    assert shuffle_bytes < sum(map(len, lines)) / 2


def test_batch_merge_matches_reference_on_skewed_data(spark, crowd):
    data_dir, _ = crowd
    assert_matches_reference(
        jobs.whole_profile(spark, data_dir), "whole_profile", data_dir
    )


def test_batch_merge_aggregates_edge_case_lines(spark, odd_data, out):
    merged_df = jobs.whole_profile(spark, odd_data, str(out))
    assert collect_rows(merged_df.filter("uid IS NULL OR uid < 'u'")) == [
        ("", "2", tax((0, "2", []))),
        ("ann", "1", tax((9, "1", ["a", "b"]))),
        ("bob", "", tax()),
        ("cy", "", tax()),
    ]
    assert quarantine(spark, out).count() == 2 * len(MALFORMED_LINES)


def test_only_hot_keys_are_preaggregated_before_shuffle(spark):
    lines = generate_profile_lines([*range(2000), *range(2000), *["hot"] * 1000], 3)
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    partitioned_df = partition_lines_by_user(
        lines_df, 8, parse_valid_profiles, merge_profiles
    )
    user_partitions = collect_rows(partitioned_df.select("uid", spark_partition_id()))
    assert (len(user_partitions), len(set(user_partitions))) == (2 * 2000 + 1, 2000 + 1)


@pytest.mark.parametrize(
    ("created_bucketed", "later_partitions"),
    [(True, 8), (True, 3), (True, 11), (False, 8)],
)
def test_table_merge_is_independent_of_bucketing_and_partition_count(
    spark, out, created_bucketed, later_partitions
):
    session = spark.newSession()
    bucketing = Bucketing("id", per_partition=2)

    def open_table(num_partitions: int, bucketed: bool = True) -> KeyedTable:
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        layout = bucketing if bucketed else None
        return KeyedTable(
            Folder(session, out / "50% a"), ["id"], max_parts=2, bucketing=layout
        )

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    ones_df = session.range(60).selectExpr("id", "1L AS n")
    open_table(8, created_bucketed).merge(ones_df.filter("id < 40"), sum_by_id)
    open_table(later_partitions).upsert(
        ones_df.filter("id IN (0, 20)").withColumn(TOMBSTONE_COLUMN, lit(True))
    )
    for num_partitions in (later_partitions, 8):
        open_table(num_partitions).merge(ones_df.filter("id >= 20"), sum_by_id)
    expected = [
        (key, (key < 40 and key != 20) + 2 * (key >= 20)) for key in range(1, 60)
    ]
    for num_partitions in (later_partitions, 8):
        assert collect_rows(open_table(num_partitions).read()) == expected
        assert collect_rows(open_table(num_partitions).read(session.range(21, 22))) == [
            (21, 3)
        ]
