"""Models beat simple baselines on holdout data and produce valid output for edge-case rows."""

import zlib
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from tagloom import jobs
from tests.builders import action, read_report
from tests.comparison import collect_rows, run_reference_query


@pytest.fixture(params=["sample", "awkward"])
def data(request, sample_data, awkward_data) -> str:
    if request.param == "sample":
        return str(sample_data / "sf0.1")
    request.getfixturevalue("without_broadcasts")
    return awkward_data


@pytest.fixture
def has_signal(data, awkward_data) -> bool:
    """Return False for the edge-case dataset, which is random and has no signal to learn."""
    return data != awkward_data


def is_held_out(key: str) -> bool:
    return zlib.crc32(key.encode()) % 5 == 0


def compute_holdout_auc(predictions: list[tuple]) -> float:
    positive_scores, negative_scores = (
        np.array(
            [
                score
                for _, label, held_out, score in predictions
                if held_out and label == target
            ]
        )
        for target in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def assert_all_users_scored(predictions: list[tuple], users: set, positives: set):
    expected = [(uid, uid in positives, is_held_out(uid)) for uid in sorted(users)]
    assert [row[:3] for row in predictions] == expected
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_lookalike_audience(spark, data, has_signal, out):
    visits = (
        run_reference_query("actions", data)
        .filter("uid <> '' AND sid <> ''")
        .select("sid, uid")
    )
    visits = set(visits.fetchall())
    visitor_counts = Counter(sid for sid, _ in visits)
    top_site = min(visitor_counts, key=lambda sid: (-visitor_counts[sid], sid))
    users = {
        uid for (uid,) in run_reference_query("holdings", data).select("uid").fetchall()
    }
    predictions = collect_rows(jobs.lookalike_audience(spark, data, str(out)))
    assert_all_users_scored(
        predictions, users, {uid for sid, uid in visits if sid == top_site}
    )
    if has_signal:
        assert compute_holdout_auc(predictions) > 0.75
        assert read_report(out)["area_under_roc"] == pytest.approx(
            compute_holdout_auc(predictions), abs=0.005
        )


def test_order_propensity(spark, data, has_signal, out):
    actions = (
        run_reference_query("actions", data)
        .filter("uid <> ''")
        .select("uid, day_id, action_type")
    )
    actions = actions.fetchall()
    users = {uid for uid, day, _ in actions if day <= "2024-03-07"}
    buyers = {
        uid
        for uid, day, action_type in actions
        if day > "2024-03-07" and action_type == 4
    }
    predictions = collect_rows(jobs.order_propensity(spark, data, str(out)))
    assert_all_users_scored(predictions, users, buyers)
    if has_signal:
        assert compute_holdout_auc(predictions) > 0.68
        assert read_report(out)["area_under_roc"] == pytest.approx(
            compute_holdout_auc(predictions), abs=0.005
        )


def test_future_actions_and_holdout_labels_do_not_leak_into_scores(spark, datasets):
    users = [f"user{i}" for i in range(60)]
    log = [("2024-03-05", action(uid, type=i % 4)) for i, uid in enumerate(users)]
    log += [("2024-03-09", action(uid, type=4)) for uid in users[3::4]]
    future_actions = [
        ("2024-03-09", action(uid, type=4 if is_held_out(uid) else 3))
        for uid in users[::2]
    ]
    baseline_scores, scores_with_future_actions = (
        dict(
            collect_rows(
                jobs.order_propensity(spark, datasets(action_log=lines)), "uid", "score"
            )
        )
        for lines in (log, log + future_actions)
    )
    assert scores_with_future_actions == pytest.approx(baseline_scores)


def test_credit_estimate(spark, data, has_signal, out):
    snapshot_df = spark.read.parquet(f"{data}/app_tags_whole.parquet").filter(
        "day_id = '2024-03-10'"
    )
    tags, credits = defaultdict(set), defaultdict(set)
    for row in snapshot_df.collect():
        if len(row.zuid or "") == 32:
            tags[row.zuid] |= set(row.tags or []) - {None}
            credits[row.zuid] |= {row.credit} - {None}
    estimates = collect_rows(jobs.credit_estimate(spark, data, str(out)))
    expected_devices = [
        (zuid, max(credits[zuid], default=None), is_held_out(zuid))
        for zuid in sorted(tags)
    ]
    assert [row[:3] for row in estimates] == expected_devices
    estimate_by_tags = {}
    for zuid, _, _, estimate in estimates:
        assert (
            0
            <= estimate
            == estimate_by_tags.setdefault(frozenset(tags[zuid]), estimate)
            <= 100
        )
    labeled_rows = [row[1:] for row in estimates if row[1] is not None]
    train_mean = np.mean(
        [credit for credit, held_out, _ in labeled_rows if not held_out]
    )
    errors = [
        (pred - credit, train_mean - credit)
        for credit, held_out, pred in labeled_rows
        if held_out
    ]
    rmse, baseline_rmse = np.sqrt(np.square(errors).mean(axis=0))
    assert (
        read_report(out)["rmse"],
        read_report(out)["baseline_rmse"],
    ) == pytest.approx((rmse, baseline_rmse))
    assert rmse < 0.8 * baseline_rmse or not has_signal


def test_user_clusters(spark, data, has_signal, out):
    user_tags = dict(
        run_reference_query("holdings", data).aggregate("uid, list(rule_id)").fetchall()
    )
    feature_index = {
        rule_id: n
        for n, rule_id in enumerate({i for ids in user_tags.values() for i in ids})
    }
    assignments = collect_rows(jobs.user_clusters(spark, data, str(out)))
    uids, clusters, distances = zip(*assignments, strict=True)
    assert list(uids) == sorted(user_tags)
    assert set(clusters) <= set(range(20))
    vectors, clusters = np.zeros((len(uids), len(feature_index))), np.array(clusters)
    for row, uid in enumerate(uids):
        vectors[row, [feature_index[rule_id] for rule_id in user_tags[uid]]] = (
            len(user_tags[uid]) ** -0.5
        )
    centroids = np.zeros((20, len(feature_index)))
    for cluster, rule_id, mean in spark.read.parquet(str(out)).collect():
        centroids[cluster, feature_index[rule_id]] = mean
    assert all(
        np.allclose(centroids[c], vectors[clusters == c].mean(axis=0))
        for c in set(clusters)
    )
    assert np.allclose(
        distances, np.linalg.norm(vectors - centroids[clusters], axis=1), atol=1e-7
    )
    single_cluster_sse = np.square(vectors - vectors.mean(axis=0)).sum()
    assert np.square(distances).sum() < 0.88 * single_cluster_sse or not has_signal


def test_tag_recommendations(spark, data, has_signal, out):
    user_tags = {"whole": defaultdict(set), "daily": defaultdict(set)}
    entries = (
        run_reference_query("profile_entries", data)
        .filter("uid <> ''")
        .select("origin, uid, rule_id")
    )
    for origin, uid, rule_id in entries.fetchall():
        user_tags[origin][uid].add(rule_id)
    tag_counts = Counter(
        rule_id for ids in user_tags["whole"].values() for rule_id in ids
    )
    tags_by_popularity = sorted(
        tag_counts, key=lambda rule_id: (-tag_counts[rule_id], rule_id)
    )
    recommendations = defaultdict(list)
    for uid, *row in collect_rows(jobs.tag_recommendations(spark, data, str(out))):
        recommendations[uid].append(row)
    assert set(recommendations) <= set(user_tags["whole"])

    hits = []
    for uid, ids in user_tags["whole"].items():
        ranks, recommended_ids, scores = (
            [row[column] for row in recommendations[uid]] for column in range(3)
        )
        baseline_ids = set(
            islice(
                (rule_id for rule_id in tags_by_popularity if rule_id not in ids), 10
            )
        )
        assert ranks == list(range(1, len(baseline_ids) + 1))
        assert len(
            {rule_id for rule_id in recommended_ids if rule_id in tag_counts} - ids
        ) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        if new_ids := user_tags["daily"][uid] - ids:
            hits.append(
                (bool(new_ids & set(recommended_ids)), bool(new_ids & baseline_ids))
            )
    hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    rates = {"hit_rate": hit_rate, "baseline_hit_rate": baseline_hit_rate}
    assert read_report(out) == pytest.approx({"test_users": len(hits), **rates})
    assert hit_rate > baseline_hit_rate + 0.1 or not has_signal


def test_title_group_suggestions(spark, data, has_signal, out):
    pairs = set(run_reference_query("group_dict_load", data).fetchall())
    keys = {key for key, _ in pairs}
    titles = (
        run_reference_query("actions", data)
        .filter("title <> ''")
        .aggregate("title, count(*)")
        .fetchall()
    )
    suggestions = collect_rows(jobs.title_group_suggestions(spark, data, str(out)))
    assert [row[:3] for row in suggestions] == [
        (title, title in keys, action_count)
        for title, action_count in sorted(titles)
        if title not in keys or is_held_out(title)
    ]
    train_groups = {group for key, group in pairs if not is_held_out(key)}
    assert all(
        group in train_groups and 0 <= score <= 1 for *_, group, score in suggestions
    )
    if has_signal:
        holdout_suggestions = [
            (title, group) for title, held_out, _, group, _ in suggestions if held_out
        ]
        is_correct = [suggestion in pairs for suggestion in holdout_suggestions]
        assert read_report(out)["accuracy"] == pytest.approx(np.mean(is_correct))
        assert np.mean(is_correct) > 0.8
