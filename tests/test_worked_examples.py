"""Tests with hand-computed results, covering both sides of each boundary and tie-breaking rule.

All log lines and profiles, including the malformed ones, are synthetic.
"""

import json
import zlib
from datetime import date

import pytest
from pytest import approx

from tagloom import jobs
from tests.builders import MARCH_FIRST, action, profile, setex, tax
from tests.comparison import collect_rows

FIRST = "2024-03-01"
SNAPSHOT = "2024-03-10"
EARLIER = "2024-03-03"
DAY = 86_400
STALE, FRESH = date(2024, 2, 9), date(2024, 2, 10)
VIEW, CART, ORDER = 2, 3, 4


@pytest.fixture
def result(spark, datasets):
    """Run a job on the given datasets and collect its rows; ``log`` is one day's ingested lines."""

    def run_job(job, log=(), **tables) -> list[tuple]:
        tables.setdefault("action_log", [(FIRST, line) for line in log])
        return collect_rows(job(spark, datasets(**tables)))

    return run_job


def make_march_date(day: int) -> date:
    return date(2024, 3, day)


def shard(key: str, num_shards: int = 10) -> int:
    return zlib.crc32(key.encode()) % num_shards


def make_profile_with_ids(uid: str, ids: str, weight: int = 1, advs: tuple = ()) -> str:
    """Build a profile line with one entry per character of ``ids``."""
    return profile(uid, *[(weight, rule_id, list(advs)) for rule_id in ids])


def test_export_app_whole(result):
    exported = {"a": (FRESH, 49), "b": (FRESH, 98), "é": (date(2025, 1, 1), 0)}
    excluded = [(FRESH, 50), (FRESH, 97), (FRESH, None), (STALE, 0), (None, 0)]
    rows = [
        (key * 32, ["2", None, "", "2"], *row, SNAPSHOT)
        for key, row in exported.items()
    ]
    rows += [("x" * 32, ["1"], *row, SNAPSHOT) for row in excluded]
    rows += [
        ("y" * 31, ["1"], FRESH, 0, SNAPSHOT),
        ("y" * 33, ["1"], FRESH, 0, SNAPSHOT),
    ]
    rows += [("y" * 32, [], FRESH, 0, SNAPSHOT), ("y" * 32, ["1"], FRESH, 0, EARLIER)]
    assert result(jobs.export_app_whole, app_tags_whole=rows * 2) == [
        (setex(key * 32, 3888000, "2,,2"), shard(key * 32)) for key in exported
    ]


def test_export_pc_whole_latest(result):
    rows = [
        ("ann", "1", make_march_date(1)),
        ("ann", "62", make_march_date(5)),
        ("ann", "2", make_march_date(5)),
    ]
    rows += [
        ("ann", "x,0", make_march_date(9)),
        ("bob", "3", FRESH),
        ("cy", "3", STALE),
        ("", "3", FRESH),
    ]
    assert result(
        jobs.export_pc_whole_latest, pc_tags_whole=[(*r, SNAPSHOT) for r in rows]
    ) == [
        ("ann", make_march_date(5), setex("ann", 25 * DAY, "10,2"), shard("ann")),
        ("bob", FRESH, setex("bob", DAY, "3"), shard("bob")),
    ]


def test_serving_key_conflicts(result):
    app_rows = [("a", ["1", "2"]), ("a", ["2", "1"]), ("b", ["1"]), ("b", ["1", None])]
    pc_rows = [("ann", "1", 10), ("ann", "1", 9), ("bob", "1", 9), ("bob", "2", 9)]
    assert result(
        jobs.serving_key_conflicts,
        app_tags_incr=[(key * 32, tags, SNAPSHOT) for key, tags in app_rows],
        pc_tags_whole=[
            (uid, tags, make_march_date(day), SNAPSHOT) for uid, tags, day in pc_rows
        ],
    ) == [
        ("export_app_incr", "a" * 32, 2, 2, 45 * DAY, 45 * DAY),
        ("export_pc_whole", "ann", 2, 1, 29 * DAY, 30 * DAY),
    ]


def test_store_expected_state(result):
    update_dates = {
        "ann": make_march_date(9),
        "ends": date(2024, 2, 14),
        "lasts": date(2024, 2, 15),
    }
    changes = [("2", 11), ("3", 13), ("junk", 14), ("4", 15)]
    assert result(
        jobs.store_expected_state,
        pc_tags_whole=[
            (uid, "1", updtime, SNAPSHOT) for uid, updtime in update_dates.items()
        ],
        pc_tags_incr=[
            ("cy", "1", SNAPSHOT),
            *[("ann", t, f"2024-03-{d}") for t, d in changes],
        ],
    ) == [
        ("ann", "3", make_march_date(13), date(2024, 4, 12), shard("ann")),
        ("lasts", "1", make_march_date(10), make_march_date(16), shard("lasts")),
    ]


def test_expiry_forecast(result):
    rows = [
        ("ann", "7,7", FRESH),
        ("bob", "7", make_march_date(10)),
        ("bob", "8", FRESH),
    ]
    rows.append(("cy", "7", make_march_date(11)))
    forecast = result(
        jobs.expiry_forecast, pc_tags_whole=[(*row, SNAPSHOT) for row in rows]
    )
    assert forecast == [
        (7, 1, 1, 2),
        *[(7, days_ahead, 0, 2) for days_ahead in range(2, 30)],
        (7, 30, 1, 1),
    ]


def test_reshard_plan(result):
    rows = [("é", "1", make_march_date(day), SNAPSHOT) for day in (9, 10, 10)]
    plan = result(jobs.reshard_plan, pc_tags_whole=rows)
    assert plan == [("pc", shard("é"), shard("é", 16), 2, 1, 2 * 43)]


def test_serving_hit_rate(result):
    visits = [
        ("ann", 3),
        ("ann", 4),
        ("ann", 4),
        ("ann", 5),
        ("bob", 5),
        ("cy", 4),
        ("", 4),
    ]
    updtime_expiring_march_5 = date(2024, 2, 4)
    assert result(
        jobs.serving_hit_rate,
        [action(uid, second=(day - 1) * DAY) for uid, day in visits],
        pc_tags_whole=[
            (uid, "1", updtime_expiring_march_5, EARLIER) for uid in ("ann", "bob")
        ],
        pc_tags_incr=[
            ("bob", "1", EARLIER),
            ("cy", "1", "2024-02-29"),
            ("ann", "x", "2024-03-04"),
        ],
    ) == [
        (make_march_date(3), "shop", "unknown", 1, 1, None),
        (make_march_date(4), "shop", "hit", 3, 2, 2.0),
        (make_march_date(5), "shop", "expired", 1, 1, 2.0),
        (make_march_date(5), "shop", "hit", 1, 1, 2.0),
    ]


def test_log_quality(result):
    timestamp_lines = [
        json.dumps({"uid": 5, "serverTime": ts}) for ts in (10**9 - 1, 10**9, 10**10)
    ]
    day1_lines = [action(), action(), "", " ", "[]", *timestamp_lines]
    day2_lines = [action(), action(second=DAY - 1), action(second=DAY)]
    log = [(FIRST, line) for line in day1_lines] + [
        ("2024-03-02", line) for line in day2_lines
    ]
    assert result(jobs.log_quality, action_log=log) == [
        (FIRST, 8, 1, 5, 2, 3, 2, 1, 1),
        ("2024-03-02", 3, 0, 3, 0, 0, 0, 2, 1),
    ]


def test_log_field_census(result):
    log = ['{"version":"1","a":"5","others":{"b":{"c":1}}}', '{"version":"1","a":null}']
    assert result(
        jobs.log_field_census, [*log, '{"version":1,"others":[true]}', "{cut"]
    ) == [
        ("", "others", "array", 1, 1.0),
        ("", "version", "number", 1, 1.0),
        ("1", "a", "null", 1, 0.5),
        ("1", "a", "string", 1, 0.5),
        ("1", "others", "object", 1, 0.5),
        ("1", "others.b", "object", 1, 0.5),
        ("1", "version", "string", 2, 1.0),
    ]


def test_profile_audit(result):
    whole_lines = [
        "",
        "a\x01\x01{}",
        make_profile_with_ids("a", "1", 10**12),
        profile("b"),
    ]
    whole_lines.append(make_profile_with_ids("a", "1", 10**12 - 1))
    whole_lines += ["c\x012\x01" + tax((1, "1", ["s", "s"]), (1, "1", []))]
    daily_rows = [
        (day, make_profile_with_ids("a", "1"))
        for day in ("2024-02-16", "2024-02-16", "2024-02-17")
    ]
    assert result(
        jobs.profile_audit, whole_profiles=whole_lines, daily_profiles=daily_rows
    ) == [
        ("daily", 1, "uid_twice"),
        ("daily", 2, "uid_twice"),
        ("whole", 1, "few_fields"),
        ("whole", 2, "bad_json"),
        ("whole", 3, "bad_entry"),
        ("whole", 4, "no_entries"),
        *[("whole", 6, finding) for finding in ("adv_twice", "id_twice", "ids_differ")],
    ]


def test_profile_window(result):
    entries = [
        ("02-22", 100, "x"),
        ("02-23", 2, "b"),
        ("02-23", 2, "b"),
        ("02-29", -5, "a"),
    ]
    lines = [
        (f"2024-{d}", make_profile_with_ids("", "1", w, [adv]))
        for d, w, adv in [*entries, ("03-01", 100, "x")]
    ]
    assert result(jobs.profile_window, daily_profiles=lines) == [
        ("", "1", -1, 2, ["a", "b"])
    ]


def test_profile_decay(result):
    daily_weights = [
        ("02-22", 4),
        ("02-28", 1),
        ("02-29", 1),
        ("02-29", -9),
        ("03-01", 100),
    ]
    assert result(
        jobs.profile_decay,
        whole_profiles=[
            make_profile_with_ids("ann", "1", 8),
            make_profile_with_ids("ann", "2", 0),
        ],
        daily_profiles=[
            (f"2024-{day}", make_profile_with_ids("ann", "1", weight))
            for day, weight in daily_weights
        ],
    ) == [("ann", "1", 14, approx(2 + 2 + 0.5 ** (1 / 7) + 1))]


def test_rule_change_impact(result):
    visits = [("ann", "p"), ("bob", "p"), ("bob", "q?x"), ("", "p")]
    log = [action(uid, url=url) for uid, url in visits]
    rules = ["p\t1", "p\t9", "q\t1", "p\t2", "p\t"]
    impact = result(jobs.rule_change_impact, log, private_rules=rules)
    assert impact == [("1", 2, 1, 0, 1), ("2", 0, 2, 2, 0)]


def test_rule_coverage(result):
    assert result(
        jobs.rule_coverage,
        [action(url="p"), action(url="p"), action("", url="p#x", title="a b")],
        private_rules=["p\t9", "p\t1", "q\t1", "r\t2"],
        group_dict=["a+b\t1\t1"],
    ) == [
        ("private", "1", 2, 1, 3, 1),
        ("private", "2", 1, 0, 0, 0),
        ("public", "1", 1, 1, 1, 0),
    ]


def test_untagged_pages(result):
    log = [action(uid, url="shared") for uid in ("ann", "bob")] + [
        action(url="often?x")
    ] * 3
    log += [action(url=f"once{i:02}") for i in range(19)] + [action("", url="anon")] * 5
    log += [
        action("cy", url="often", title="t"),
        action(url=""),
        action(sid="", url="p"),
    ]
    assert result(jobs.untagged_pages, log, group_dict=["t\t1"]) == [
        ("shop", 1, "shared", 2, 2),
        ("shop", 2, "often", 1, 3),
        *[("shop", i + 3, f"once{i:02}", 1, 1) for i in range(18)],
    ]


def test_tag_by_url_prefix(result):
    log = [action(url=url) for url in ("a/b?x", "a/bc", "a/", "a", "A/b", "axb")]
    rules = ["a/\t1", "a/b\t2", "a%\t3", "a/b?\t4"]
    tagged = result(jobs.tag_by_url_prefix, log, private_rules=rules)
    assert tagged == [("ann", "1", 1, 1), ("ann", "2", 2, 1)]


def test_tag_by_keyword(result):
    log = [
        action(title=title)
        for title in ("big RED \t shoes red", "shoes red", "reds", "É")
    ]
    tagged = result(
        jobs.tag_by_keyword, log, group_dict=["red+shoes\t1\t2", "Red\t2", "é\t3"]
    )
    assert tagged == [("ann", "1", 1), ("ann", "2", 2)]


def test_tag_by_search_phrase(result):
    matched_refs = ["?q=a+b", "x?y=1&q=a%20b&q=no#z", "?q=%c3%A9"]
    unmatched_refs = [
        "#?q=a+b",
        "?Q=a+b",
        "?aq=a+b",
        "?q=no&q=a+b",
        "?q=a%2520b",
        "?q=%",
        "?q=%FF",
    ]
    log = [action(ref=ref) for ref in matched_refs + unmatched_refs]
    rules = ["a+b\t1", "é\t1", "%\t2", "\N{REPLACEMENT CHARACTER}\t2"]
    assert result(jobs.tag_by_search_phrase, log, group_dict=rules) == [
        ("ann", "1", 3, 2)
    ]


def test_audience_sizes(result):
    lines = [make_profile_with_ids("ann", "1", 2, ["", "a"])] * 2 + [
        make_profile_with_ids("bob", "12", -1),
        make_profile_with_ids("", "3"),
    ]
    sizes = result(jobs.audience_sizes, whole_profiles=[*lines, profile("cy")])
    assert sizes == [("1", 2, 3, 2, 1.0), ("2", 1, -1, 0, 0.5)]


def test_advertiser_audiences(result):
    visitor_profiles = [
        make_profile_with_ids(uid, uid, advs=["shop"]) for uid in "abcd"
    ]
    other_profiles = [make_profile_with_ids(uid, "1") for uid in "abc"] + [
        make_profile_with_ids(uid, "2") for uid in "abefgh"
    ]
    audiences = result(
        jobs.advertiser_audiences, whole_profiles=visitor_profiles + other_profiles
    )
    assert audiences == [("shop", "1", 3, 4, approx(2))]


def test_audience_overlap(result):
    tags_by_user = {
        "a": "123",
        "b": "123",
        "c": "12",
        "d": "1",
        "e": "4",
        "f": "4",
        "": "123",
    }
    overlap = result(
        jobs.audience_overlap,
        whole_profiles=[make_profile_with_ids(*row) for row in tags_by_user.items()],
    )
    assert overlap == [("1", "2", 3, 4, 3, 0.75, approx(1.5))]


def test_audience_top_users(result):
    lines = [make_profile_with_ids(uid, "12") for uid in "abcdefghij"] + [
        make_profile_with_ids("k", "2", 2),
        make_profile_with_ids("k", "1", 0),
    ]
    top_users = result(jobs.audience_top_users, whole_profiles=lines)
    assert top_users == [
        ("1", "a", 1, 1, 10),
        ("2", "a", 2, 1, 11),
        ("2", "k", 1, 2, 11),
    ]


def test_audience_trend(result):
    activity = [
        (16, "ann"),
        (22, "bob"),
        (22, "bob"),
        (23, "bob"),
        (23, "cy"),
        (23, ""),
    ]
    assert result(
        jobs.audience_trend,
        whole_profiles=[make_profile_with_ids("cy", "1")],
        daily_profiles=[
            (f"2024-02-{day}", make_profile_with_ids(uid, "1", 0))
            for day, uid in activity
        ],
    ) == [
        ("1", "2024-02-16", 1, 1, 1),
        ("1", "2024-02-22", 1, 1, 2),
        ("1", "2024-02-23", 2, 0, 2),
    ]


def test_audience_churn(result):
    previous_rows = [
        ("ann", "1", FRESH),
        ("bob", "1", date(2024, 2, 3)),
        ("cy", "2", date(2024, 2, 2)),
    ]
    current_rows = [
        ("ann", "1,01", FRESH),
        ("bob", "1", STALE),
        ("cy", "2", FRESH),
        ("di", "3", None),
    ]
    rows = [(*row, EARLIER) for row in previous_rows] + [
        (*row, SNAPSHOT) for row in current_rows
    ]
    churn = result(jobs.audience_churn, pc_tags_whole=rows)
    assert churn == [(1, 1, 0, 1, 0.5), (2, 0, 1, 0, None)]


def test_audience_expansion(result):
    lines = [
        make_profile_with_ids("ann", "1"),
        make_profile_with_ids("bob", "1"),
        make_profile_with_ids("cy", "2"),
        profile("di"),
    ]
    log = [action(type=ORDER), action("bob", type=CART), action("di", type=ORDER)]
    scores = result(jobs.audience_expansion, log, whole_profiles=lines)
    assert scores == [
        ("ann", True, approx(0.575)),
        ("bob", False, approx(0.425)),
        ("cy", False, 0),
    ]


def test_audience_reach_plan(result):
    tags_by_user = {
        "a": "56",
        "b": "56",
        "c": "5",
        "d": "4",
        "e": "3",
        "elsewhere": "4",
    }
    tags_by_user |= {f"u{i}": chr(ord("A") + i) for i in range(11)}
    log = [action(uid) for uid in "aabcdexyz"] + [
        action(f"u{n}", "wide") for n in range(11)
    ]
    plan = result(
        jobs.audience_reach_plan,
        log,
        whole_profiles=[make_profile_with_ids(*r) for r in tags_by_user.items()],
    )
    assert plan == [
        ("shop", 1, "5", 3, 3, 3 / 8),
        ("shop", 2, "3", 1, 4, 4 / 8),
        ("shop", 3, "4", 1, 5, 5 / 8),
        *[
            ("wide", n, rule_id, 1, n, n / 11)
            for n, rule_id in enumerate("ABCDEFGHIJ", 1)
        ],
    ]


def test_channel_tag_reach(result):
    app_rows = [("a", FRESH, 49), ("b", FRESH, 50), ("c", STALE, 98), ("d", FRESH, 98)]
    pc_rows = [("ann", FRESH), ("bob", STALE), ("", FRESH)]
    assert result(
        jobs.channel_tag_reach,
        app_tags_whole=[
            (key * 32, ["01", "2,3", None], *row, SNAPSHOT) for key, *row in app_rows
        ],
        pc_tags_whole=[(uid, "2,x", updtime, SNAPSHOT) for uid, updtime in pc_rows],
    ) == [(1, 4, 2, 0, 0), (2, 0, 0, 2, 1)]


@pytest.mark.parametrize("everyone", [1000, 1001])
def test_tag_itemsets(result, everyone):
    user_tags = ["123"] * 5 + ["12"] + ["45"] * 4 + ["6"] * (everyone - 10)
    lines = [make_profile_with_ids(f"u{i}", ids) for i, ids in enumerate(user_tags)]
    itemsets = result(jobs.tag_itemsets, whole_profiles=lines)
    expected_counts = (
        {"12": 6, "123": 5, "13": 5, "23": 5} if everyone == 1000 else {"12": 6}
    )
    assert itemsets == [
        ("\x03".join(ids), len(ids), n, n / everyone)
        for ids, n in expected_counts.items()
    ]


def test_purchase_funnel(result):
    events_by_user = {
        "at once": [(ORDER, 5), (CART, 5), (VIEW, 5)],
        "ordered early": [(CART, 1), (VIEW, 2), (ORDER, 3), (CART, 4)],
        "carted early": [(CART, 1), (VIEW, 2), (ORDER, 3)],
        "never viewed": [(CART, 1), (ORDER, 2)],
    }
    log = [
        action(uid, second=offset, type=event_type)
        for uid in events_by_user
        for event_type, offset in events_by_user[uid]
    ]
    assert result(jobs.purchase_funnel, log) == [("shop", 4, 3, 2, 1)]


def test_order_attribution(result):
    week_seconds = 7 * DAY
    touchpoints = [(0, "old"), (1, "b"), (1, "A/x"), (2, "SHOP"), (2, "")]
    log = [
        action(second=offset, url="http://shop/", ref=f"http://{host}")
        for offset, host in touchpoints
    ]
    log += [
        action(second=offset, type=ORDER)
        for offset in (0, week_seconds + 1, week_seconds + 1, week_seconds + 2)
    ]
    assert result(jobs.order_attribution, log) == [
        ("ann", "shop", MARCH_FIRST, "old", MARCH_FIRST),
        ("ann", "shop", MARCH_FIRST + week_seconds + 1, "a", MARCH_FIRST + 1),
        ("ann", "shop", MARCH_FIRST + week_seconds + 2, None, None),
    ]


def test_cohort_retention(result):
    ann_visits = [(0, 0), (DAY, 1), (3 * DAY, 1), (4 * DAY - 1, 0)]
    log = [action(second=offset, is_new=is_new) for offset, is_new in ann_visits]
    log += [action("bob", second=2 * DAY - 1, is_new=1), action("cy", second=DAY)]
    cohorts = result(jobs.cohort_retention, log)
    assert cohorts == [
        (make_march_date(2), 0, 2, 2, 1.0),
        (make_march_date(2), 2, 1, 2, 0.5),
    ]


def test_browser_features(result):
    log = [action(bfs="a=1\x00a=1\x00a=2=3\x00=x\x00flag\x00B="), action("", bfs="a=1")]
    features = result(jobs.browser_features, log)
    expected = [("B", "", 1, 1), ("a", "1", 2, 1), ("a", "2=3", 1, 1)]
    assert features == [("shop", *row) for row in expected]


def test_suspect_users(result):
    log = [action("burst", second=offset) for offset in [*range(30, 49), 89]]
    log += [action("slower", second=offset) for offset in [*range(30, 49), 48, 90]]
    log += [action("roamer", ip=str(i)) for i in range(11)]
    log += [action("commuter", ip=ip) for ip in ["", *"0123456789"]]
    assert result(jobs.suspect_users, log) == [
        ("burst", 20, 0, 20),
        ("roamer", 11, 11, 11),
    ]


def test_identity_clusters(result):
    user_ips = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", ""), ("e", "")]
    user_ips += [(f"home{n}", "home") for n in range(10)] + [
        (f"work{n}", "work") for n in range(11)
    ]
    user_ips += [("roamer", str(n)) for n in range(11)] + [
        ("tourist", str(n)) for n in range(2, 12)
    ]
    clusters = result(
        jobs.identity_clusters, [action(uid, ip=ip, bfs="x=1") for uid, ip in user_ips]
    )
    expected = {uid: (uid, 1) for uid, _ in user_ips} | {
        f"home{n}": ("home0", 10) for n in range(10)
    }
    expected |= dict.fromkeys(["a", "b", "c", "tourist"], ("a", 4))
    assert {row[0]: row[1:] for row in clusters} == expected


def test_identity_profiles(result):
    device = {"ip": "1", "bfs": "x=1"}
    assert result(
        jobs.identity_profiles,
        [action("a", **device), action("b", url="p", **device), action("", url="p")],
        private_rules=["p\t1"],
        whole_profiles=[
            make_profile_with_ids("a", "1", -3, ["old"]),
            make_profile_with_ids("b", "12"),
            make_profile_with_ids("c", "1"),
        ],
    ) == [
        ("a", "1", -1, ["old", "shop"], 2),
        ("a", "2", 1, [], 1),
        ("c", "1", 1, [], 1),
    ]
