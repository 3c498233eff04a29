"""Tests that sketches and neighbour search stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tagloom import jobs
from tagloom.plans.sketches.reach import estimate_reach
from tagloom.plans.warehouse import Warehouse
from tagloom.sources.days import Days
from tests.builders import action, profile, write_datasets
from tests.comparison import collect_rows, run_reference_query


def make_numbered_action(n: int, sid: str) -> str:
    return action(
        f"u{n}", sid, ip=f"ip{n % 190 if n % 3 else n}", url=f"p{math.isqrt(n + 9)}"
    )


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    """Write a dataset with enough distinct users to force every sketch into estimation mode."""
    days = ["2024-03-01", "2024-03-02", "2024-03-03"]
    visitors = {
        "a": range(60_000),
        "b": range(55_000, 100_000),
        "c": range(300),
        "d": range(-9, 0),
    }
    return write_datasets(
        tmp_path_factory.mktemp("crowded"),
        action_log=[
            (days[0], make_numbered_action(n, sid))
            for sid, users in visitors.items()
            for n in users
        ],
        pc_tags_incr=[
            (f"u{n}", f"1,{n % 20 + 2}", day)
            for day_index, day in enumerate(days)
            for n in range(day_index * 20_000, day_index * 20_000 + 40_000)
        ],
        whole_profiles=[
            profile(f"u{n}", (n * n % 9973 - 50, "1", [])) for n in range(40_000)
        ],
        daily_profiles=[("2024-02-29", f"u{n}") for n in range(30_000, 80_000)],
    )


@pytest.fixture(params=["sample", "awkward", "crowded"])
def data(request, sample_data) -> str:
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    if request.param == "awkward":
        request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue(f"{request.param}_data")


def group_sets_by_key(rows) -> dict:
    sets = defaultdict(set)
    for *key, member in rows:
        sets[key[0] if len(key) == 1 else tuple(key)].add(member)
    return dict(sets)


def test_audience_reach(spark, data):
    user_tags = (
        run_reference_query("pc_tag_ids", data)
        .filter("mode = 'incr'")
        .select("tag_id, day_id, uid")
    )
    users = group_sets_by_key(user_tags.fetchall())
    estimates = collect_rows(jobs.approx_audience_reach(spark, data))
    assert [row[:2] for row in estimates] == sorted(users)
    cumulative_users = defaultdict(set)
    within_tolerance = []
    for tag, day, daily_reach, cumulative_reach in estimates:
        cumulative_users[tag] |= users[tag, day]
        for estimate, exact in (
            (daily_reach, len(users[tag, day])),
            (cumulative_reach, len(cumulative_users[tag])),
        ):
            assert abs(estimate - exact) <= max(0.15 * exact, 3)
            within_tolerance.append(abs(estimate - exact) <= max(0.05 * exact, 2))
    assert sum(within_tolerance) >= 0.99 * len(within_tolerance)


def test_estimates_date_range_reach_from_compact_stored_sketches(
    spark, crowded_data, out
):
    jobs.approx_audience_reach(spark, crowded_data, str(out))
    sketches_df = spark.read.parquet(str(out))
    assert max(len(row.sketch) for row in sketches_df.collect()) < 10_000
    reach = dict(
        estimate_reach(sketches_df, Days("2024-03-02", "2024-03-03")).collect()
    )
    assert reach[1] == pytest.approx(60_000, rel=0.05)


def test_site_overlap(spark, data):
    visits = (
        run_reference_query("actions", data)
        .filter("uid <> '' AND sid <> ''")
        .select("sid, uid")
    )
    visitors = group_sets_by_key(visits.fetchall())
    estimates = collect_rows(jobs.approx_site_overlap(spark, data))
    assert [row[:2] for row in estimates] == list(combinations(sorted(visitors), 2))
    for a, b, approx_intersection, approx_union in estimates:
        intersection = len(visitors[a] & visitors[b])
        union = len(visitors[a] | visitors[b])
        assert (
            abs(approx_intersection - intersection)
            <= 0.1 * intersection + 0.005 * union + 1
        )
        assert abs(approx_union - union) <= 0.05 * union + 2


def test_weight_quantiles(spark, data):
    reference = run_reference_query("holdings", data).aggregate(
        "rule_id, list(weight ORDER BY weight)"
    )
    weights_by_rule = dict(reference.fetchall())
    estimates = collect_rows(jobs.approx_weight_quantiles(spark, data))
    assert [row[0] for row in estimates] == sorted(weights_by_rule)
    for rule_id, n_users, *quantiles in estimates:
        assert n_users == len(weights_by_rule[rule_id])
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((q - 0.005) * n_users)
            max_rank = math.ceil((q + 0.005) * n_users)
            assert estimate in weights_by_rule[rule_id][max(min_rank, 1) - 1 : max_rank]


def test_hot_keys(spark, data):
    fields = ("uid", "ip", "sid", "page")
    actions = run_reference_query("actions", data).select(", ".join(fields)).fetchall()
    exact = Counter(key for row in actions for key in zip(fields, row, strict=True))
    estimates = {
        (field, value): n
        for field, value, n in jobs.approx_hot_keys(spark, data).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.005 * len(actions)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact[key] >= 0.004 * len(actions)
        assert abs(estimate - exact[key]) <= 0.001 * len(actions)


def test_known_users(spark, data):
    warehouse = Warehouse(spark, data)
    known_uids, daily_uids = (
        {row.line.split("\x01")[0] for row in lines.collect() if row.line}
        for lines in (warehouse.whole_lines(), warehouse.daily_lines())
    )
    results = collect_rows(jobs.approx_known_users(spark, data))
    assert [uid for uid, _ in results] == sorted(daily_uids)
    assert all(maybe_known for uid, maybe_known in results if uid in known_uids)
    false_positives = sum(
        maybe_known for uid, maybe_known in results if uid not in known_uids
    )
    assert false_positives <= 0.01 * len(daily_uids - known_uids) + 5


def test_known_users_filter_uses_few_bytes_per_user(spark, crowded_data, out):
    jobs.approx_known_users(spark, crowded_data, str(out))
    assert sum(path.stat().st_size for path in out.glob("*.parquet")) < 3.5 * 40_000


def test_similar_users(spark, data):
    rule_ids_by_user = group_sets_by_key(
        run_reference_query("holdings", data).select("uid, rule_id").fetchall()
    )
    eligible_users = {
        uid: ids for uid, ids in rule_ids_by_user.items() if len(ids) >= 5
    }
    similarities = {}
    for (uid, ids), (other_uid, other_ids) in combinations(eligible_users.items(), 2):
        if (jaccard := len(ids & other_ids) / len(ids | other_ids)) >= 0.5:
            similarities[uid, other_uid] = similarities[other_uid, uid] = jaccard
    results = collect_rows(jobs.similar_users(spark, data))
    assert all(
        similarities[uid, other_uid] == jaccard for uid, other_uid, jaccard in results
    )
    match_counts = Counter(uid for uid, _ in similarities)
    assert Counter(row[0] for row in results) == {
        uid: min(n, 5) for uid, n in match_counts.items()
    }
