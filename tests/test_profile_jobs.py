"""Test profile job I/O, input validation and failure recovery. All log lines are synthetic."""

import json
import random
import shutil
from pathlib import Path

import pytest

from tagloom import jobs
from tagloom.folders import Folder
from tagloom.plans.profiles import daily, erasure, nightly
from tagloom.plans.profiles.daily import run_daily
from tagloom.plans.profiles.increment import run_increment
from tagloom.plans.profiles.nightly import NightlyPipeline
from tagloom.plans.profiles.stored import read_profile_sets
from tagloom.plans.profiles.tables import WholeProfileTable
from tagloom.plans.profiles.whole import run_whole
from tagloom.plans.warehouse import Warehouse
from tagloom.sources.days import Days
from tests.builders import (
    action,
    profile,
    quarantine,
    setex,
    subfolders,
    tax,
    write_text,
    read_output_lines,
    read_output_text,
)
from tests.comparison import assert_matches_reference, collect_rows

FIRST, SECOND = "2024-03-01", "2024-03-02"


def stop(*_):
    raise RuntimeError("stopped")


@pytest.fixture
def text_data(tmp_path) -> Path:
    """Create a data directory containing only text files."""
    data_dir = tmp_path / "text"
    tagged_lines = [action(url="p?x"), action(sid="mall", url="p", title="red shoes")]
    write_text(
        data_dir / "action_log" / FIRST / "a.log.gz", [*tagged_lines, "", "{cut", "[]"]
    )
    write_text(
        data_dir / "action_log" / SECOND / "a.log",
        [action("bob", url="p"), action(url="p")],
    )
    write_text(data_dir / "private_rules", ["p\t99", "p\t100"])
    write_text(data_dir / "group_dict", ["red+shoes\t7\t62"])
    write_text(
        data_dir / "whole_profiles" / "a.gz",
        [profile("ann", (5, "7", ["old"])), "damaged"],
    )
    write_text(
        data_dir / "daily_profiles" / "2024-02-29" / "a.gz",
        [profile("cy", (1, "9", []))],
    )
    return data_dir


def get_daily_input_paths(data_dir: Path) -> list[str]:
    return [
        str(data_dir / name) for name in ("action_log", "private_rules", "group_dict")
    ]


ANN_DAY_ONE_PROFILE = profile(
    "ann", (2, "100", ["mall", "shop"]), (1, "62", ["mall"]), (1, "7", ["mall"])
)


def test_daily_reads_and_writes_text(spark, text_data, out):
    run_daily(spark, *get_daily_input_paths(text_data), str(out))
    assert subfolders(out) == [f"day_id={FIRST}", f"day_id={SECOND}"]
    assert read_output_lines(out / f"day_id={FIRST}") == [ANN_DAY_ONE_PROFILE]
    quarantined_rows = collect_rows(quarantine(spark, out), "reason", "line")
    assert quarantined_rows == [("malformed_json", "{cut"), ("not_an_object", "[]")]


def test_rejected_line_is_not_tagged_and_is_quarantined_once(spark, datasets, out):
    malformed_line = action(url="p", title="t") + "]}"
    data_dir = datasets(
        action_log=[(FIRST, malformed_line)] * 2,
        private_rules=["p\t1"],
        group_dict=["t\t2\t3"],
    )
    assert jobs.daily_profile(spark, data_dir, str(out)).isEmpty()
    assert collect_rows(quarantine(spark, out), "line_no", "line") == [
        (1, malformed_line),
        (2, malformed_line),
    ]


def test_daily_rerun_overwrites_only_its_partition_even_when_empty(
    spark, text_data, out
):
    run_daily(spark, *get_daily_input_paths(text_data), str(out))
    for line, expected in [
        (action("cy", url="p"), [profile("cy", (1, "100", ["shop"]))]),
        (action("cy", url="untagged"), []),
    ]:
        write_text(text_data / "action_log" / SECOND / "a.log", [line])
        run_daily(spark, *get_daily_input_paths(text_data), str(out), Days.only(SECOND))
        assert read_output_lines(out / f"day_id={SECOND}") == expected
        assert read_output_lines(out / f"day_id={FIRST}") == [ANN_DAY_ONE_PROFILE]


def test_failed_daily_run_preserves_existing_partition(
    spark, text_data, out, monkeypatch
):
    run_daily(spark, *get_daily_input_paths(text_data), str(out))
    write_text(text_data / "private_rules", ["p\t1"])
    monkeypatch.setattr(daily, "write_quarantine", stop)
    with pytest.raises(RuntimeError):
        run_daily(spark, *get_daily_input_paths(text_data), str(out))
    assert read_output_lines(out / f"day_id={FIRST}") == [ANN_DAY_ONE_PROFILE]


def test_uid_cannot_inject_profile_line(spark, datasets, out):
    malicious_uid = "x\n" + profile("ann", (9, "1", []))
    data_dir = datasets(
        action_log=[(FIRST, action(malicious_uid, url="p"))], private_rules=["p\t1"]
    )
    assert collect_rows(jobs.daily_profile(spark, data_dir, str(out)), "uid") == [
        (malicious_uid,)
    ]
    assert read_output_lines(out / f"day_id={FIRST}") == []
    merged_df = run_whole(spark, [str(out)], str(out.parent / "whole"))
    assert collect_rows(merged_df) == [(malicious_uid, "1", tax((1, "1", ["shop"])))]


@pytest.mark.parametrize("as_base", [False, True])
def test_merged_output_round_trips_large_weights_and_bom_uids(spark, tmp_path, as_base):
    large_weight = 6 * 10**11
    bom_uid = "\N{BYTE ORDER MARK}ann"
    first_path = write_text(
        tmp_path / "first" / "a", ["", *[profile(bom_uid, (large_weight, "1", []))] * 2]
    )
    second_path = write_text(
        tmp_path / "second" / "a", [profile("ann", (large_weight, "1", ['"']))] * 2
    )
    run_whole(
        spark,
        [first_path, second_path],
        merged_path := str(tmp_path / "merged 100% once"),
    )
    paths, base_path = (
        ([second_path], merged_path) if as_base else ([merged_path, second_path], None)
    )
    assert collect_rows(
        run_whole(spark, paths, str(tmp_path / "twice"), base_path=base_path)
    ) == [
        ("ann", "1", tax((4 * large_weight, "1", ['"']))),
        (bom_uid, "1", tax((2 * large_weight, "1", []))),
    ]


def test_whole_merges_weights_ids_and_advs(spark, tmp_path, out):
    write_text(
        tmp_path / "in" / "old" / "a.gz", [profile("ann", (2, "22", ["a"])), "damaged"]
    )
    new_profile = profile("ann", (1, "30", ["a"]), ("1.9", 22, ["b"]))
    write_text(tmp_path / "in" / "new" / "b", [new_profile])
    run_whole(spark, [str(tmp_path / "in")], str(out))
    assert read_output_lines(out) == [
        profile("ann", (3, "22", ["a", "b"]), (1, "30", ["a"]))
    ]
    assert collect_rows(quarantine(spark, out), "reason", "line") == [
        ("few_fields", "damaged")
    ]
    with pytest.raises(ValueError, match="overlaps"):
        run_whole(spark, [str(out)], str(out))


def test_incremental_merge_matches_full_merge(spark, awkward_data, tmp_path):
    lines = [
        row.line for row in Warehouse(spark, awkward_data).profile_lines().collect()
    ]
    random.Random(1).shuffle(lines)
    previous_paths = []
    for step in range(3):
        batch_path = write_text(tmp_path / f"part{step}" / "lines", lines[step::3])
        merged_df = run_whole(
            spark, [batch_path, *previous_paths], str(tmp_path / f"whole{step}")
        )
        previous_paths = [str(tmp_path / f"whole{step}")]
    assert_matches_reference(merged_df, "whole_profile", awkward_data)


def test_merge_into_base_matches_full_merge(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    base_path = str(tmp_path / "base")
    run_whole(spark, [str(data_dir / "whole_profiles.parquet")], base_path)
    daily_paths = [str(data_dir / "daily_profiles.parquet")]
    merged_df = run_whole(
        spark, daily_paths, str(tmp_path / "next"), base_path=base_path
    )
    assert_matches_reference(merged_df, "whole_profile", data_dir)
    with pytest.raises(ValueError, match="overlaps"):
        run_whole(spark, daily_paths, base_path, base_path=base_path)


def test_reconciliation_detects_all_mismatch_types(spark, datasets, tmp_path):
    rule_ids = ("kept", "doubled", "lost", "moved", "adv", "listed")
    inputs = [
        profile("ann", *[(1, rule_id, ["a"]) for rule_id in rule_ids]),
        profile("bob"),
        profile("cy"),
    ]
    ann_entries = [
        (1, "kept", ["a"]),
        (2, "doubled", ["a"]),
        (0, "moved", ["a"]),
        (1, "adv", []),
    ]
    mismatched_lines = [
        profile("ann", *ann_entries, (0, "invented", []), (1, "listed", ["a"])).replace(
            "\x03listed", ""
        ),
        profile("bob", (1, "moved", ["a"])),
    ]
    merged_path = write_text(tmp_path / "merged" / "a.gz", mismatched_lines)
    reconciliation_df = jobs.merge_reconciliation(
        spark, datasets(whole_profiles=inputs), merged_dir=merged_path
    )
    actual = dict(reconciliation_df.select("rule_id", "balanced").collect())
    assert actual == {
        rule_id: rule_id == "kept" for rule_id in (*rule_ids, "invented", None)
    }


def test_increment_passes_lines_through_unchanged(spark, tmp_path, out):
    whole_path = write_text(
        tmp_path / "whole" / "a", ["ann\x01x", "twice", "twice\x01", ""]
    )
    write_text(tmp_path / "daily" / FIRST / "a", ["ann\x01 {cut", "twice", "new", ""])
    run_increment(spark, whole_path, str(tmp_path / "daily"), str(out))
    assert read_output_lines(out / f"day_id={FIRST}") == [
        "ann\x01 {cut",
        "twice",
        "twice",
    ]


def test_split_partitions_output_by_day_and_status(spark, datasets, out):
    lines = [(FIRST, "ann\x011"), (FIRST, "bob\x012"), (SECOND, "bob\x013")]
    jobs.incr_split(
        spark, datasets(whole_profiles=["ann", "ann"], daily_profiles=lines), str(out)
    )
    assert {
        str(path.relative_to(out)): read_output_lines(path) for path in out.glob("*/*")
    } == {
        f"day_id={FIRST}/status=known": ["ann\x011"],
        f"day_id={FIRST}/status=new": ["bob\x012"],
        f"day_id={SECOND}/status=returning": ["bob\x013"],
    }


def test_reingesting_day_overwrites_only_its_partition(spark, text_data, out):
    jobs.log_ingest(spark, str(text_data), str(out))
    write_text(text_data / "action_log" / SECOND / "a.log", [action("cy")])
    rerun_df = jobs.log_ingest(spark, str(text_data), str(out), Days.only(SECOND))
    assert collect_rows(rerun_df, "uid") == [("cy",)]
    assert collect_rows(spark.read.parquet(str(out)), "uid") == [
        ("ann",),
        ("ann",),
        ("cy",),
    ]
    assert quarantine(spark, out).count() == 2


def test_reports_read_ingested_days_from_typed_table(spark, awkward_data, tmp_path):
    data_dir = str(shutil.copytree(awkward_data, tmp_path / "data"))
    jobs.log_ingest(spark, data_dir, f"{data_dir}/actions", Days(SECOND, "2024-03-10"))
    for job_name in ("tag_actions", "visit_sessions", "site_traffic"):
        assert_matches_reference(
            getattr(jobs, job_name)(spark, data_dir), job_name, awkward_data
        )


def test_raw_logs_are_not_read_for_ingested_days(spark, text_data):
    jobs.log_ingest(spark, str(text_data), str(text_data / "actions"), Days.only(FIRST))
    actions_df = Warehouse(spark, str(text_data)).actions("day_id", "page")
    assert collect_rows(actions_df) == [(FIRST, "p")] * 2 + [(SECOND, "p")] * 2
    assert not [
        path for path in actions_df.inputFiles() if f"action_log/{FIRST}" in path
    ]


def test_item_keys_are_stable_after_ingestion_and_late_files_are_included(
    spark, text_data
):
    def collect_keys() -> list[tuple]:
        return collect_rows(
            jobs.tag_actions(spark, str(text_data)), "line_no", "origin", "rule_id"
        )

    original_keys = collect_keys()
    for day in (FIRST, SECOND):
        jobs.log_ingest(
            spark, str(text_data), str(text_data / "actions"), Days.only(day)
        )
    assert collect_keys() == original_keys and len(set(original_keys)) == 6
    write_text(text_data / "action_log" / FIRST / "late.log", [action(url="p")])
    updated_keys = collect_keys()
    assert len(updated_keys) == 7 and set(original_keys) < set(updated_keys)


def test_rule_files_and_entries_are_read_from_text(spark, text_data, out):
    data_dir = str(text_data)
    assert collect_rows(jobs.private_rules_load(spark, data_dir)) == [
        ("p", "100", 2, 1)
    ]
    assert collect_rows(jobs.group_dict_load(spark, data_dir)) == [
        ("red shoes", "62"),
        ("red shoes", "7"),
    ]
    entries = collect_rows(
        jobs.profile_entries(spark, data_dir, str(out)), "origin", "day_id", "weight"
    )
    assert entries == [("daily", "2024-02-29", 1), ("whole", None, 5)]
    assert collect_rows(quarantine(spark, out), "origin", "line") == [
        ("whole", "damaged")
    ]


def test_tag_lists_quarantine_bad_weights_and_skip_incomplete_items(
    spark, datasets, out
):
    tag_lists = [
        ("ann", "7\x03b\x031\x027\x03a\x031.9\x02short\x03x\x03"),
        (None, "8\x03a\x031e12"),
    ]
    combined_df = jobs.tag_list_combine(spark, datasets(tag_lists=tag_lists), str(out))
    assert collect_rows(combined_df) == [
        ("", "", tax()),
        ("ann", "7", tax((2, "7", ["a", "b"]))),
    ]
    assert collect_rows(quarantine(spark, out), "reason", "item") == [
        ("bad_weight", "8\x03a\x031e12")
    ]


def test_restarted_backfill_skips_completed_days(spark, datasets, out):
    late_action = action(url="p")
    next_day_action = action("bob", second=86_400, url="p")
    log = [(SECOND, late_action), ("2024-03-03", late_action)]
    data_dir = datasets(action_log=log, private_rules=["p\t1"])
    jobs.daily_profile_backfill(spark, data_dir, str(out), run_name="march")
    data_dir = datasets(
        action_log=[*log, (SECOND, next_day_action)], private_rules=["p\t2"]
    )
    restarted_df = jobs.daily_profile_backfill(
        spark, data_dir, str(out), run_name="march"
    )
    assert collect_rows(restarted_df, "uid", "ids") == [("ann", "1"), ("bob", "2")]
    assert read_output_lines(out / f"event_day={FIRST}") == [
        profile("ann", (1, "1", ["shop"]))
    ]
    jobs.daily_profile_backfill(spark, data_dir, str(out), run_name="new-rules")
    assert read_output_lines(out / f"event_day={FIRST}") == [
        profile("ann", (1, "2", ["shop"]))
    ]


def test_backfill_recomputes_after_late_data_arrives(spark, text_data, out):
    jobs.daily_profile_backfill(spark, str(text_data), str(out))
    write_text(text_data / "action_log" / SECOND / "late.log", [action("cy", url="p")])
    rerun_df = jobs.daily_profile_backfill(spark, str(text_data), str(out))
    assert collect_rows(rerun_df, "uid") == [("ann",), ("bob",), ("cy",)]


def test_backfill_is_idempotent(spark, awkward_data, out):
    jobs.daily_profile_backfill(spark, awkward_data, str(out))
    rerun_df = jobs.daily_profile_backfill(spark, awkward_data, str(out))
    assert_matches_reference(rerun_df, "daily_profile_backfill", awkward_data)


def test_whole_profile_upsert_applies_each_day_once_in_any_order(
    spark, awkward_data, out
):
    for day in ("2024-02-29", "2024-02-16", "2024-02-29"):
        jobs.whole_profile_upsert(spark, awkward_data, str(out), Days.only(day))
    assert WholeProfileTable(Folder(spark, out)).applied_days == [
        "2024-02-16",
        "2024-02-29",
    ]
    table_df = jobs.whole_profile_upsert(spark, awkward_data, str(out))
    assert_matches_reference(table_df, "whole_profile_upsert", awkward_data)
    quarantined_rows = collect_rows(quarantine(spark, out), "day_id", "line_no")
    assert len(set(quarantined_rows)) == len(quarantined_rows) > 0


def test_browser_export_reads_published_user_tags(spark, text_data, tmp_path):
    table_path = tmp_path / "served" / "pc_tags_whole"
    for day in ("2024-02-29", FIRST, FIRST):
        jobs.profile_to_user_tags(spark, str(text_data), str(table_path), day)
    assert subfolders(table_path) == ["day_id=2024-02-29", f"day_id={FIRST}"]
    exported_rows = collect_rows(
        jobs.export_pc_whole(spark, str(table_path.parent), day=FIRST), "kv"
    )
    assert exported_rows == [
        (setex("cy", 29 * 86_400, "9"),),
        (setex("ann", 15 * 86_400, "7"),),
    ]


@pytest.fixture
def opt_out_data(datasets):
    return datasets(
        action_log=[(FIRST, action("ann", type=9)), (FIRST, action("", type=9))],
        whole_profiles=["ann", "bob\x01", "\x01"],
        pc_tags_incr=[("ann", "1", FIRST), (None, "2", FIRST), ("Ann", "3", SECOND)],
    )


def test_erasure_preserves_unrelated_rows(spark, opt_out_data, out):
    jobs.profile_erasure(spark, opt_out_data, str(out))
    warehouse = Warehouse(spark, str(out))
    assert collect_rows(warehouse.whole_lines(), "line_no", "line") == [
        (2, "bob\x01"),
        (3, "\x01"),
    ]
    assert collect_rows(warehouse.tags("pc_tags_incr")) == [
        (None, "2", FIRST),
        ("Ann", "3", SECOND),
    ]


def test_erasure_publishes_nothing_if_opted_out_user_remains(
    spark, opt_out_data, out, monkeypatch
):
    monkeypatch.setattr(erasure, "_write_without", lambda users, df, folder: df)
    with pytest.raises(RuntimeError, match="pc_tags_incr"):
        jobs.profile_erasure(spark, opt_out_data, str(out))
    assert not out.exists()


def test_failed_nightly_run_resumes_without_double_counting(
    spark, text_data, out, monkeypatch
):
    def create_pipeline():
        return NightlyPipeline(
            Warehouse(spark, str(text_data)), Folder(spark, out), FIRST
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(NightlyPipeline, "merge_whole", stop)
        create_pipeline().run()
    completed_steps = ["daily", "increment", "today", "today_known"]
    assert (
        sorted(path.parent.name for path in out.glob("*/day_id=*")) == completed_steps
    )
    assert subfolders(out / "state") == ["_staging", "start"]
    assert create_pipeline().run() == ["state", "whole", "user_tags", "records"]
    assert create_pipeline().run() == []

    ann_profile = profile(
        "ann",
        (2, "100", ["mall", "shop"]),
        (1, "62", ["mall"]),
        (6, "7", ["mall", "old"]),
    )
    assert read_output_lines(out / "whole" / f"day_id={FIRST}") == [
        ann_profile,
        profile("cy", (1, "9", [])),
    ]
    assert read_output_lines(out / "increment" / f"day_id={FIRST}") == [
        ANN_DAY_ONE_PROFILE
    ]
    (shard,) = (out / "records" / f"day_id={FIRST}").glob("partition_id=*")
    assert read_output_text(shard) == setex("ann", 2592000, "10,1C,7") + "\n"


def test_nightly_run_builds_on_previous_state(spark, text_data, out):
    jobs.nightly_run(spark, str(text_data), str(out), FIRST)
    summary_df = jobs.nightly_run(spark, str(text_data), str(out), SECOND)
    rows_by_uid = {row.uid: row for row in summary_df.collect()}
    entries = json.loads(rows_by_uid["ann"].tax)["tax"]
    assert entries[0] == {"w": 3, "id": "100", "advs": ["mall", "shop"]}
    assert rows_by_uid["ann"].kv == setex("ann", 2592000, "1C")
    assert (rows_by_uid["bob"].in_increment, rows_by_uid["bob"].kv) == (False, None)


def test_missed_nightly_run_can_be_backfilled(spark, datasets, out):
    days = [f"2024-03-0{day}" for day in (1, 3, 2, 4)]
    data_dir = datasets(
        action_log=[(day, action(url="p")) for day in days], private_rules=["p\t1"]
    )
    for weight, day in enumerate(days, 1):
        summary_df = jobs.nightly_run(spark, data_dir, str(out), day)
        assert collect_rows(summary_df, "tax") == [(tax((weight, "1", ["shop"])),)]


def test_nightly_runs_preserve_values_unsupported_by_text_format(spark, datasets, out):
    large_weight = 6 * 10**11
    bom_uid = "\N{BYTE ORDER MARK}ann"
    uids = ["ann", "two\nlines", bom_uid]
    data_dir = datasets(
        action_log=[
            (day, action(uid, title="t")) for day in (FIRST, SECOND) for uid in uids
        ],
        group_dict=["t\t5\t7\x018"],
        whole_profiles=[profile("ann", (large_weight, "1", []))] * 2,
    )
    jobs.nightly_run(spark, data_dir, str(out), FIRST)
    summary_df = jobs.nightly_run(spark, data_dir, str(out), SECOND)
    new_entries = [(2, "5", ["shop"]), (2, "7\x018", ["shop"])]
    expected_tax = dict.fromkeys(uids, tax(*new_entries)) | {
        "ann": tax((2 * large_weight, "1", []), *new_entries)
    }
    assert collect_rows(summary_df, "uid", "tax", "in_increment", "kv") == [
        (uid, expected_tax[uid], True, setex(uid, 2592000, "5")) for uid in uids
    ]
    written_df = read_profile_sets(spark, [str(out / "whole" / f"day_id={SECOND}")])
    assert collect_rows(written_df, "uid", "ids", "tax") == collect_rows(
        summary_df, "uid", "ids", "tax"
    )


def test_nightly_run_scans_existing_entries_once_without_shuffling_them(
    spark, text_data, out, monkeypatch, capsys
):
    monkeypatch.setattr(
        nightly, "_write_state", lambda merged_df, *_: stop(merged_df.explain())
    )
    with pytest.raises(RuntimeError):
        jobs.nightly_run(spark, str(text_data), str(out))
    plan = capsys.readouterr().out
    assert [
        plan.count(node) for node in ("Bucketed: true", "FileScan", "Exchange")
    ] == [1, 2, 1]


def test_nightly_run_rejects_invalid_date(spark, text_data, out):
    with pytest.raises(ValueError):
        jobs.nightly_run(spark, str(text_data), str(out), "2024-02-30")
    assert not out.parent.exists()
