"""Test the generic operators against brute-force Python implementations and on skewed data."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
)

from tagloom.operators.components import connected_components
from tagloom.operators.cooccurrence import count_cooccurrences
from tagloom.operators.increments import repeat_lines_per_match
from tagloom.operators.itemsets import find_frequent_itemsets
from tagloom.operators.lookup import BROADCAST_SETTING, Lookup
from tagloom.operators.neighbours import find_similar_sets
from tagloom.operators.ranking import rank_within_groups, top_n_per_group
from tagloom.operators.timeline import (
    with_nearest,
    with_session_start,
    with_trailing_sum,
)
from tagloom.sources.lines import LINE_SCHEMA
from tests.comparison import sort_rows, collect_rows


def create_baskets_df(spark, baskets: dict):
    rows = [(uid, sorted(ids)) for uid, ids in baskets.items()]
    return spark.createDataFrame(rows, "uid string, ids array<string>")


def generate_random_baskets(
    num_users: int, num_ids: int, size_range: tuple[int, int]
) -> dict[str, set[str]]:
    rng = random.Random(num_users)
    vocabulary = [str(i) for i in range(num_ids)]
    return {
        f"u{n}": set(rng.sample(vocabulary, rng.randint(*size_range)))
        for n in range(num_users)
    }


def test_lookup_checks_value_sizes_before_broadcasting(spark):
    spark.conf.set(BROADCAST_SETTING, "100000")
    try:
        assert Lookup(
            spark.range(10).withColumn("text", lit("x")), ["id"]
        ).fits_broadcast
        wide_df = spark.range(10).withColumn("texts", array(repeat(lit("x"), 20_000)))
        assert not Lookup(wide_df, ["id"]).fits_broadcast
    finally:
        spark.conf.unset(BROADCAST_SETTING)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        Lookup(spark.range(3), ["id"]).join(spark.range(3).selectExpr("int(id) AS id"))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_matches_plain_join(spark, how):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 700, 1)) AS key", "id"
    )
    lookup_df = spark.range(600).selectExpr("id div 2 AS key", "id AS value")
    assert collect_rows(Lookup(lookup_df, ["key"]).join(df, how)) == collect_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_shuffled_lookup_spreads_identical_hot_key_rows_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        skewed_df = spark.range(24_000).selectExpr("if(id % 2 = 0, 0, id) AS id")
        joined_df = Lookup(spark.range(24_000), ["id"]).join(skewed_df)
        partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
        assert partition_counts_df.agg(F.max("count")).first()[0] < 24_000 / 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_are_consecutive_when_group_spans_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaabcd"), rng.randint(0, 20), number) for number in range(3000)
    ]
    df = spark.createDataFrame(rows, "name string, weight int, number int")
    group_sizes = Counter(row[0] for row in rows)
    ranks = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        ranks[row[0]] += 1
        expected.append((*row, ranks[row[0]], group_sizes[row[0]]))
    order_by = [desc("weight"), "number"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert collect_rows(rank_within_groups(df, ["name"], order_by)) == sort_rows(
            expected
        )
        for n in (3, 1500):
            expected_top_n = sort_rows(row[:4] for row in expected if row[3] <= n)
            assert (
                collect_rows(top_n_per_group(df, ["name"], order_by, n))
                == expected_top_n
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeats_line_for_thousands_of_matches(spark):
    daily_df = spark.createDataFrame(
        [(1, "2024-03-01", "hot"), (2, "2024-03-01", "new")], LINE_SCHEMA
    )
    whole_df = spark.range(2500).selectExpr("id AS line_no", "'hot' AS line")
    copies = collect_rows(repeat_lines_per_match(daily_df, whole_df), "line", "copy_no")
    assert copies == [("hot", copy_no) for copy_no in range(1, 2501)]


@pytest.mark.parametrize("min_users", [1, 3])
def test_cooccurrence_counts_are_exact_with_large_baskets(spark, min_users):
    baskets = generate_random_baskets(200, 40, (1, 6))
    baskets |= {
        f"wide{uid}": ids
        for uid, ids in generate_random_baskets(5, 330, (150, 300)).items()
    }
    item_counts = Counter(item for ids in baskets.values() for item in ids)
    pair_counts = Counter(
        pair for ids in baskets.values() for pair in combinations(sorted(ids), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_users
    ]
    counts_df = count_cooccurrences(
        create_baskets_df(spark, baskets), "ids", "ids", min_users
    )
    assert collect_rows(counts_df) == sort_rows(expected)


def test_cooccurrence_avoids_pair_explosion_for_huge_baskets(spark):
    huge_basket = {str(i) for i in range(100_000)}
    baskets = {"shared": huge_basket, "crawler": huge_basket, "ann": {"1", "2", "x"}}
    counts_df = count_cooccurrences(create_baskets_df(spark, baskets), "ids", "ids", 3)
    assert collect_rows(counts_df) == [("1", "2", 3, 3, 3)]


def test_cooccurrence_across_two_item_columns(spark):
    sites = generate_random_baskets(60, 5, (0, 3))
    ids = generate_random_baskets(61, 9, (1, 5))
    rows = [(uid, list(sites[uid]), list(ids[uid])) for uid in sites]
    df = spark.createDataFrame(
        rows, "uid string, sites array<string>, ids array<string>"
    )
    pair_counts = Counter(
        pair for _, left, right in rows for pair in product(left, right)
    )
    actual = collect_rows(
        count_cooccurrences(df, "sites", "ids", 6), "item_a", "item_b", "shared_users"
    )
    assert actual == sort_rows(
        (*pair, count) for pair, count in pair_counts.items() if count >= 6
    )


def test_frequent_itemsets(spark):
    baskets = generate_random_baskets(150, 12, (1, 8)) | {
        "wide": {"", *map(str, range(25))}
    }
    counts = Counter(
        itemset
        for ids, size in product(baskets.values(), (2, 3, 4))
        for itemset in combinations(sorted(ids), size)
    )
    expected = sort_rows(
        (list(itemset), support) for itemset, support in counts.items() if support >= 6
    )
    assert any(len(itemset) == 4 for itemset, _ in expected)
    assert (
        collect_rows(find_frequent_itemsets(create_baskets_df(spark, baskets), 6, 4))
        == expected
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [f"c{n:04d}" for n in range(1000)]
    star = [f"s{n}" for n in range(500)]
    edges = [
        *pairwise(chain),
        *product(star, ["hub"]),
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    grouped_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_rows(grouped_df, "nodes") == [
        (chain,),
        (sorted(["hub", *star]),),
        (["x", "y"],),
    ]


@pytest.fixture(scope="module")
def moments():
    rng = random.Random(2)
    boundary_times = [
        21_600 * n + offset
        for n in range(1, 6)
        for offset in (-3600, -60, -59, -1, 0, 1)
    ]
    times = sorted({*boundary_times, *(rng.randrange(130_000) for _ in range(150))})
    return [
        (key, time, rng.choice([None, None, time])) for key in "ab" for time in times
    ]


@pytest.mark.parametrize("reach", [3600, -3600, -50_000, 0])
def test_finds_nearest_event_within_window(spark, moments, reach):
    def find_nearest(key, time):
        start, end = sorted((time, time + reach))
        candidates = [
            value
            for row_key, ts, value in moments
            if row_key == key and start <= ts <= end
        ]
        return min(
            filter(None, candidates), key=lambda value: abs(value - time), default=None
        )

    df = spark.createDataFrame(moments, "key string, event_time long, offer long")
    result_df = with_nearest(df, ["key"], col("offer"), reach)
    expected = [(key, time, find_nearest(key, time)) for key, time, _ in moments]
    assert collect_rows(result_df, "key", "event_time", "nearest.value") == expected


def test_trailing_sum_crosses_time_bucket_boundaries(spark, moments):
    df = spark.createDataFrame(moments, "key string, event_time long, offer long")
    result_df = with_trailing_sum(df.withColumn("one", lit(1)), ["key"], "one", 60)
    expected = [
        (
            key,
            time,
            sum(row_key == key and 0 <= time - ts < 60 for row_key, ts, _ in moments),
        )
        for key, time, _ in moments
    ]
    assert collect_rows(result_df, "key", "event_time", "trailing_sum") == expected


def test_long_interval_extends_session(spark):
    intervals = [
        ("a", 0, 100),
        ("a", 5, 6),
        ("a", 110, 110),
        ("a", 121, 122),
        ("b", 7, 7),
    ]
    df = spark.createDataFrame(intervals, "key string, start_time long, end_time long")
    assert [row[3] for row in collect_rows(with_session_start(df, ["key"], 10))] == [
        0,
        0,
        0,
        121,
        7,
    ]


@pytest.mark.parametrize(("threshold", "wanted"), [(0.5, 5), (0.3, 900)])
def test_similar_sets(spark, threshold, wanted):
    baskets = generate_random_baskets(400, 40, (1, 20))
    baskets |= {
        f"copy{n}": {"a", "b", "c", "d", "e", f"own{n % 90}"} for n in range(150)
    }
    similarity = {
        (uid, other): len(ids & baskets[other]) / len(ids | baskets[other])
        for (uid, ids), other in product(baskets.items(), baskets)
        if uid != other
    }
    neighbour_counts = Counter(
        uid for (uid, _), jaccard in similarity.items() if jaccard >= threshold
    )
    actual = collect_rows(
        find_similar_sets(create_baskets_df(spark, baskets), threshold, wanted)
    )
    assert all(
        jaccard == similarity[uid, other] >= threshold for uid, other, jaccard in actual
    )
    assert len(set(actual)) == len(actual)
    expected_counts = {
        uid: min(count, wanted) for uid, count in neighbour_counts.items()
    }
    assert Counter(row[0] for row in actual) == expected_counts


def test_similar_sets_includes_pairs_exactly_at_threshold(spark):
    sets_df = spark.range(1, 150).selectExpr(
        "stack(2, id || 'a', sequence(id * 999, id * 1000 - 1),"
        " id || 'b', sequence(id * 999, id * 1001 - 1)) AS (uid, ids)"
    )
    assert find_similar_sets(sets_df, 0.5, 5).count() == 2 * 149


def test_similar_sets_avoids_pairwise_comparison_of_duplicates(spark):
    duplicates_df = spark.range(60_000).selectExpr(
        "string(id) AS uid", "split('a b c d e', ' ') AS ids"
    )
    assert find_similar_sets(duplicates_df, 0.5, 5).count() == 5 * 60_000
