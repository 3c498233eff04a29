"""Streaming results are independent of arrival order, micro-batch size and restarts."""

import json
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagloom import jobs
from tagloom.folders import Folder
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.keyed_table import KeyedTable
from tagloom.sources.lines import LINE_SCHEMA
from tagloom.sources.tables import TAG_SCHEMAS
from tagloom.streaming.activity import (
    LiveAudienceActivity,
    LiveCartFollowUp,
    LiveSessions,
)
from tagloom.streaming.exports import LiveBrowserExport
from tagloom.streaming.following import STREAMING_JOBS, follow
from tagloom.streaming.ingest import LiveActions
from tests.builders import (
    MARCH_FIRST,
    action,
    quarantine,
    setex,
    subfolders,
    write_text,
    read_output_text,
)
from tests.comparison import assert_matches_reference, collect_rows

DAY = "2024-03-01"

REFERENCE_SQL_NAMES = {
    "actions": "stream_log_ingest",
    "daily_profiles": "stream_daily_profile",
    "audience_activity": "stream_audience_activity",
    "site_traffic": "stream_site_traffic",
    "sessions": "stream_sessions",
    "cart_followup": "stream_cart_followup",
    "whole_profile": "stream_whole_profile",
    "increment": "stream_incr_profile",
    "pc_export": "stream_export_pc",
}


def create_log_batch(spark, *lines):
    return spark.createDataFrame([(None, DAY, line) for line in lines], LINE_SCHEMA)


@pytest.mark.parametrize("table", STREAMING_JOBS)
def test_stream_handles_out_of_order_input_and_failure_before_commit(
    spark, awkward_data, tmp_path, out, monkeypatch, table
):
    dataset, create_live_table = STREAMING_JOBS[table]
    data_dir = tmp_path / "data"
    shutil.copytree(
        awkward_data, data_dir, ignore=shutil.ignore_patterns(f"{dataset}.parquet")
    )
    source_table = pq.read_table(Path(awkward_data) / f"{dataset}.parquet")
    row_order = random.Random(1).sample(range(len(source_table)), len(source_table))
    dataset_dir = data_dir / f"{dataset}.parquet"
    dataset_dir.mkdir()
    for i in range(4):
        pq.write_table(source_table.take(row_order[i::4]), dataset_dir / f"{i}.parquet")

    max_file_bytes = max(path.stat().st_size for path in dataset_dir.iterdir())

    def open_live_table():
        return create_live_table(Folder(spark, out), Warehouse(spark, str(data_dir)))

    live_table_class = type(open_live_table())
    original_apply = live_table_class.apply

    def fail_during_second_file(live_table, batch_df, batch_id):
        original_apply(live_table, batch_df, batch_id)
        if batch_id == 2:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(live_table_class, "apply", fail_during_second_file)
        follow(
            spark, table, str(data_dir), str(out), batch_bytes=max_file_bytes * 2 // 3
        ).awaitTermination()
    follow(
        spark, table, str(data_dir), str(out), batch_bytes=max_file_bytes * 2
    ).awaitTermination()
    assert_matches_reference(
        open_live_table().read(), REFERENCE_SQL_NAMES[table], awkward_data
    )


def test_stream_ingests_text_files_as_they_arrive(spark, tmp_path, out):
    log_dir = tmp_path / "data" / "action_log"
    no_timestamp_line = json.dumps({"uid": "bob"})
    # The truncated line is deliberately corrupted for this test.
    lines_by_file = {
        f"{DAY}/a.log": [action(), no_timestamp_line, "{cut"],
        "2024-03-05/b.gz": [action(), no_timestamp_line],
    }
    for name, lines in lines_by_file.items():
        write_text(log_dir / name, lines)
        follow(spark, "actions", str(log_dir.parent), str(out)).awaitTermination()
    assert collect_rows(LiveActions(Folder(spark, out)).read(), "uid") == [
        ("ann",),
        ("bob",),
    ]
    assert f"event_day={DAY}" in subfolders(out)
    assert collect_rows(quarantine(spark, out), "day_id", "line") == [(DAY, "{cut")]


def test_multi_file_dataset_is_replayed_in_place(spark, tmp_path, out):
    for day in range(1, 7):
        write_text(
            tmp_path / "data" / "action_log" / f"2024-03-0{day}" / "a", [action()] * 2
        )
    traffic_df = jobs.stream_site_traffic(spark, str(tmp_path / "data"), str(out))
    assert collect_rows(traffic_df, "day_id", "actions") == [
        (f"2024-03-0{n}", 2) for n in range(1, 7)
    ]
    assert len(list(out.parent.glob("_checkpoints/out/commits/[0-9]"))) == 3


@pytest.mark.parametrize("files", [1, 2, 5])
def test_rerun_reads_new_files_and_follow_does_not_double_count(
    spark, tmp_path, out, files
):
    data_dir = tmp_path / "data"
    write_text(data_dir / "private_rules", ["p\t1"])
    write_text(data_dir / "group_dict", [])
    for num_files in (files, files + 1):
        for i in range(num_files):
            write_text(data_dir / "action_log" / DAY / f"{i}.log", [action(url="p")])
        profiles_df = jobs.stream_daily_profile(spark, str(data_dir), str(out))
        assert collect_rows(profiles_df, "weight") == [(num_files,)]
        assert len(subfolders(out.parent / "_quarantine" / "out")) >= 3
    follow(spark, "daily_profiles", str(data_dir), str(out)).awaitTermination()
    assert collect_rows(
        jobs.stream_daily_profile(spark, str(data_dir), str(out)), "weight"
    ) == [(num_files,)]


def test_streaming_line_numbers_match_batch_read(spark, tmp_path, out):
    data_dir = tmp_path / "data"
    write_text(data_dir / "whole_profiles" / "a", ["ann"])
    for day, copies in [(1, 9), (2, 1), (3, 1)]:
        write_text(
            data_dir / "daily_profiles" / f"2024-03-0{day}" / "a", ["ann"] * copies
        )
    streamed_rows = collect_rows(
        jobs.stream_incr_profile(spark, str(data_dir), str(out)), "line_no", "day_id"
    )
    batch_df = Warehouse(spark, str(data_dir)).daily_lines(numbered=True)
    assert streamed_rows == collect_rows(batch_df, "line_no", "day_id")
    assert len(dict(streamed_rows).keys() - {None}) == 11


def test_late_event_merges_two_sessions(spark, out):
    live_table = LiveSessions(Folder(spark, out))
    live_table.apply(
        create_log_batch(
            spark, action(second=0), action(second=3600), action(second=5401)
        ),
        0,
    )
    assert live_table.read().count() == 3
    live_table.apply(create_log_batch(spark, action(second=1800)), 1)
    sessions = collect_rows(live_table.read(), "start_time", "end_time", "actions")
    assert sessions == [
        (MARCH_FIRST, MARCH_FIRST + 3600, 3),
        (MARCH_FIRST + 5401,) * 2 + (1,),
    ]


def test_cart_followup_handles_out_of_order_carts_and_orders(spark, out):
    live_table = LiveCartFollowUp(Folder(spark, out))
    events = [
        (4, 3600, []),
        (3, 0, [3600]),
        (4, 7100, [3600]),
        (4, 10, [10]),
        (3, 11, [10, 3600]),
    ]
    for batch_id, (action_type, second, expected) in enumerate(events):
        live_table.apply(
            create_log_batch(spark, action(type=action_type, second=second)), batch_id
        )
        assert [
            order_time - MARCH_FIRST
            for (order_time,) in collect_rows(live_table.read(), "order_time")
        ] == expected


def test_failure_between_table_upserts_does_not_double_count_users(
    spark, datasets, out, monkeypatch
):
    tagger = Warehouse(spark, datasets(private_rules=["p\t1"])).tagger()
    batch_df = create_log_batch(spark, action(url="p"))
    original_upsert = KeyedTable.upsert

    def fail_on_seen_table(table, *args):
        if table.folder.name == "seen":
            raise RuntimeError("stopped")
        original_upsert(table, *args)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(KeyedTable, "upsert", fail_on_seen_table)
        LiveAudienceActivity(Folder(spark, out), tagger).apply(batch_df, 0)
    live_table = LiveAudienceActivity(Folder(spark, out), tagger)
    live_table.apply(batch_df, 0)
    live_table.apply(batch_df, 1)
    assert collect_rows(live_table.read()) == [(MARCH_FIRST, "1", 2, 1)]


def test_each_batch_exports_only_changed_records(spark, out):
    live_table = LiveBrowserExport(Folder(spark, out))
    first_batch = [
        (uid, "1", "2024-03-02") for uid in ("more", "same", "older", "newer")
    ]
    second_batch = [("more", "2", "2024-03-02"), ("same", "1", "2024-03-02")]
    second_batch += [("older", "2", "2024-03-01"), ("newer", "2", "2024-03-03")]
    for batch_id, rows in enumerate([first_batch, second_batch]):
        live_table.apply(
            spark.createDataFrame(rows, TAG_SCHEMAS["pc_tags_incr"]), batch_id
        )
    exported = "".join(map(read_output_text, out.glob("shards/batch=1/partition_id=*")))
    merged_record = setex("more", 2592000, "1,2") + "\n"
    newer_record = setex("newer", 2592000, "2") + "\n"
    assert exported in (merged_record + newer_record, newer_record + merged_record)
