"""Tests for export output, export validation and loading, and snapshot tables."""

import gzip
import io
import json
import time
import zlib
from datetime import date
from pathlib import Path

import pytest

from tagloom import jobs
from tagloom.folders import Folder
from tagloom.operators.records import ServingPolicy
from tagloom.plans.audiences.selection import Segment
from tagloom.plans.serving import loading, run
from tagloom.plans.serving.checks import validate_export_records
from tagloom.plans.serving.loading import Delivery, DeliveryError
from tagloom.plans.serving.sites import build_store_sites
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks import text
from tagloom.sinks.stores import InboxSite, ShardFile, StoreSite, TransferPolicy
from tagloom.sources.shards import decode_file, read_shards
from tests.builders import (
    action,
    profile,
    quarantine,
    read_report,
    setex,
    subfolders,
    read_output_lines,
    read_output_text,
)
from tests.comparison import assert_matches_reference, sort_rows, collect_rows

DAY = "2024-03-10"


def get_shard_dir(export_dir: Path, key: str) -> Path:
    return export_dir / f"partition_id={zlib.crc32(key.encode()) % 10}"


def test_shard_files_match_wire_format(spark, datasets, out):
    device_id = "0123456789abcdef" * 2
    jobs.export_app_incr(
        spark, datasets(app_tags_incr=[(device_id, ["1100"], DAY)] * 2), str(out)
    )
    expected = (
        f"*4\r\n$5\r\nsetex\r\n$32\r\n{device_id}\r\n$7\r\n3888000\r\n$4\r\n1100\r\n"
    )
    assert read_output_text(get_shard_dir(out, device_id)) == expected


def test_export_removes_stale_shards(spark, datasets, out):
    initial_rows = [(f"user{i}", "1", DAY) for i in range(100)]
    jobs.export_pc_incr(spark, datasets(pc_tags_incr=initial_rows), str(out))
    assert len(subfolders(out)) == 10
    jobs.export_pc_incr(
        spark, datasets(pc_tags_incr=[("ann", "62,007,7", DAY)]), str(out)
    )
    assert subfolders(out) == [get_shard_dir(out, "ann").name]
    assert (
        read_output_text(get_shard_dir(out, "ann"))
        == setex("ann", 2592000, "10,7") + "\n"
    )


@pytest.mark.parametrize(
    ("day", "modes"),
    [(DAY + "x", ["incr"]), (DAY, ["incr", "all"]), (DAY, "all"), (DAY, [])],
)
def test_export_run_rejects_invalid_arguments_before_writing(
    spark, awkward_data, out, day, modes
):
    with pytest.raises(ValueError):
        jobs.export_run(spark, awkward_data, str(out), day, modes)
    assert not out.parent.exists()


def test_export_run_stops_on_failure_and_restarts_without_duplicates(
    spark, awkward_data, out, monkeypatch
):
    original_write_shards = run.write_shards

    def fail_on_pc_channel(records, folder, writers):
        if folder.name == "pc":
            raise RuntimeError("stopped")
        original_write_shards(records, folder, writers)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(run, "write_shards", fail_on_pc_channel)
        jobs.export_run(spark, awkward_data, str(out), modes=["INCR", "Whole"])
    assert list(out.glob("*/*/_SUCCESS")) == [out / "incr" / "app" / "_SUCCESS"]
    assert_matches_reference(
        jobs.export_run(spark, awkward_data, str(out)), "export_run", awkward_data
    )


def test_export_run_stats_match_written_files(spark, awkward_data, out):
    for shard in jobs.export_run(
        spark, awkward_data, str(out), modes="Whole"
    ).collect():
        folder = out / shard.mode / shard.channel / f"partition_id={shard.partition_id}"
        decoded_files = [decode_file(path.read_bytes()) for path in folder.glob("*.gz")]
        keys = [fields[1] for records in decoded_files for fields, _, _ in records]
        file_stats = (len(keys), len(set(keys)), len(read_output_text(folder).encode()))
        assert (shard.records, shard.store_keys, shard.bytes) == file_stats


def test_opt_out_writes_one_delete_to_its_shard(spark, datasets, out):
    log = [
        (DAY, action(uid, type=action_type))
        for uid, action_type in [("é", 9), ("é", 9), ("", 9), ("bob", 1)]
    ]
    jobs.export_opt_outs(spark, datasets(action_log=log), str(out))
    assert subfolders(out) == [get_shard_dir(out, "é").name]
    assert read_output_text(get_shard_dir(out, "é")) == "*2\r\n$3\r\ndel\r\n$2\r\né\r\n"


def test_resharding_matches_fresh_export(spark, datasets, tmp_path):
    def replay_exports(*exports: str) -> dict:
        stores = {}
        for path in (
            path for export in exports for path in (tmp_path / export).glob("*/*.gz")
        ):
            for (_, key, *record), _, _ in decode_file(path.read_bytes()):
                stores[path.parent.name, key] = record
        return {
            shard_and_key: record for shard_and_key, record in stores.items() if record
        }

    data_dir = datasets(
        pc_tags_whole=[(f"u{n}", str(n), date(2024, 3, 9), DAY) for n in range(1, 40)]
    )
    jobs.export_pc_whole(spark, data_dir, str(tmp_path / "old"))
    jobs.export_pc_whole(
        spark, data_dir, str(tmp_path / "new"), policy=ServingPolicy(shards=16)
    )
    jobs.reshard_moves(spark, data_dir, str(tmp_path / "moves"))
    assert (
        replay_exports("old", "moves/load/pc", "moves/cleanup/pc")
        == replay_exports("new")
        != {}
    )


def test_over_capacity_shard_is_flagged_but_not_truncated(spark, datasets):
    data_dir = datasets(pc_tags_incr=[(uid, "1", DAY) for uid in "abc"])
    policy = ServingPolicy(shards=1, shard_capacity=2)
    shards_df = jobs.export_run(spark, data_dir, modes=["incr"], policy=policy)
    expected = [("app", 0, False), ("pc", 3, True)]
    assert collect_rows(shards_df, "channel", "records", "over_capacity") == expected


def test_capped_export_reports_dropped_devices(spark, awkward_data, out):
    num_devices = jobs.export_app_capped(spark, awkward_data, str(out)).count()
    assert read_report(out)["cap"] == 70_000_000 and not any(
        read_report(out)["lost_devices"].values()
    )
    exported_rows = jobs.export_app_capped(
        spark, awkward_data, str(out), cap=1
    ).collect()
    assert (
        sum(read_report(out)["lost_devices"].values())
        == num_devices - len(exported_rows)
        > 0
    )
    assert all(
        read_output_text(get_shard_dir(out, row.zuid)) == row.kv + "\n"
        for row in exported_rows
    )


def test_rejected_rows_are_written_with_their_outcome(spark, awkward_data, out):
    reported_df = jobs.export_rejects(spark, awkward_data, str(out)).filter(
        "outcome <> 'accepted'"
    )
    written_df = spark.read.parquet(str(out)).groupBy("table_name", "outcome").count()
    assert collect_rows(written_df) == collect_rows(
        reported_df, "table_name", "outcome", "input_rows"
    )


def test_validation_reports_corrupt_records_and_continues(spark, out):
    valid_record = setex("ann", 60, "a") + "\n"
    # Synthetic records, deliberately corrupted for this test.
    corrupt_records = {
        "byte_length": valid_record.replace("$3", "$2"),
        "line_ending": valid_record.replace("\r", ""),
        "piece_count": valid_record.replace("*4", "*5"),
        "header": "hello\r\n",
        "command": valid_record.replace("setex", "setnx"),
        "lifetime": setex("ann", 0, "a") + "\n",
        "shard": setex("bob", 60, "a") + "\n",
        "value": setex("ann", 60, "a,") + "\n",
    }
    shard_dir = get_shard_dir(out, "ann")
    shard_dir.mkdir(parents=True)
    for fault, record in corrupt_records.items():
        (shard_dir / f"{fault}.gz").write_bytes(
            gzip.compress((valid_record + record + valid_record).encode())
        )
    (shard_dir / "damaged_file.gz").write_bytes(
        gzip.compress(valid_record.encode())[:12]
    )

    results = validate_export_records(Folder(spark, out)).collect()
    faults = sorted((Path(row.file).stem, row.fault) for row in results if row.fault)
    assert faults == sorted(
        (fault, fault) for fault in [*corrupt_records, "damaged_file"]
    )
    assert [row.tag_ids for row in results if not row.fault] == [[10]] * 2 * len(
        corrupt_records
    )


def test_valid_shards_are_read_without_python_udfs(spark, datasets, out, capsys):
    jobs.export_pc_incr(spark, datasets(pc_tags_incr=[("*é $", "1,62", DAY)]), str(out))
    records_df = read_shards(Folder(spark, out))
    records_df.explain()
    assert "Arrow" not in capsys.readouterr().out
    assert collect_rows(records_df, "pieces", "fault") == [
        (["setex", "*é $", "2592000", "1,10"], None)
    ]


@pytest.mark.parametrize(("writers", "files"), [(1, 1), (3, 3), (100, 5)])
def test_shard_file_count_depends_on_size_and_writer_limit(
    spark, datasets, out, monkeypatch, writers, files
):
    monkeypatch.setattr(text, "RECORDS_PER_SHARD_FILE", 20)
    data_dir = datasets(pc_tags_incr=[(f"user{i}", "1", DAY) for i in range(200)])
    jobs.export_pc_incr(
        spark, data_dir, str(out), policy=ServingPolicy(shards=2, incr_writers=writers)
    )
    assert [len(list((out / shard).glob("*.gz"))) for shard in subfolders(out)] == [
        files
    ] * 2


class RecordingStream(io.BytesIO):
    """Fake store connection that records writes and returns a fixed reply."""

    reply = b"+OK\r\n"

    def read1(self, size):
        return self.reply

    def close(self):
        self.flush()


@pytest.fixture
def store(monkeypatch):
    stream = RecordingStream()
    monkeypatch.setattr(
        StoreSite, "connect", lambda site, address: {("one", 1): stream}[address]
    )
    return stream


def test_store_receives_all_commands_for_its_shard(store):
    commands = "".join(setex(f"é\r\n{i}", 60, "a") + "\n" for i in range(2500)).encode()
    site = StoreSite("north", {"pc": {0: ("zero", 0), 1: ("one", 1)}})
    shard_file = ShardFile("a.gz", "incr", "pc", 1, 2500, gzip.compress(commands))
    start_time = time.monotonic()
    site.load(shard_file, 4 * len(commands))
    assert time.monotonic() - start_time >= 0.25
    assert store.getvalue() == commands
    for store.reply in (b"-OOM\r\n", b""):
        with pytest.raises(ConnectionError):
            site.load(shard_file, 1e12)


@pytest.fixture
def one_record(spark, datasets, out) -> list[Folder]:
    jobs.export_pc_incr(
        spark, datasets(pc_tags_incr=[("ann", "1", DAY)]), str(out / "incr" / "pc")
    )
    return [Folder(spark, out / "incr" / "pc")]


def test_delivery_retries_failing_sites_without_blocking_others(spark, one_record, out):
    receipts_dir = out / "receipts"

    class FlakySite(StoreSite):
        """Site that fails ``int(name)`` times, each time waiting for the healthy site to finish."""

        def load(self, shard_file, bytes_per_second):
            attempts = len(list(out.glob(f"{self.name}-try*")))
            if attempts < int(self.name):
                deadline = time.monotonic() + 60
                while not list(receipts_dir.glob("0/*/_SUCCESS")):
                    assert time.monotonic() < deadline
                    time.sleep(0.05)
                (out / f"{self.name}-try{attempts}").touch()
                raise ConnectionError("unreachable")

    sites = [FlakySite(name, {"pc": dict.fromkeys(range(10))}) for name in "920"]
    delivery = Delivery(one_record, DAY, TransferPolicy(pause_seconds=0))
    with pytest.raises(DeliveryError) as exc_info:
        delivery.to_all(sites, Folder(spark, receipts_dir))
    assert list(exc_info.value.failures) == ["9"] and len(list(out.glob("9-try*"))) == 3
    assert sorted(path.parts[-3] for path in receipts_dir.glob("*/*/_SUCCESS")) == [
        "0",
        "2",
    ]


def test_corrupt_copy_is_not_published(spark, one_record, out, monkeypatch):
    # Deliberately corrupted for this test: the framing is valid but the value is wrong.
    corrupt_content = gzip.compress(f"{setex('ann', 2592000, '2')}\n".encode())
    original_copier_to = loading.copier_to

    def make_corrupting_copier(folders):
        copy = original_copier_to(folders)
        return lambda shard_file, rate: copy(
            shard_file._replace(content=corrupt_content), rate
        )

    delivery = Delivery(one_record, DAY)
    sites = [InboxSite("west", str(out / "in box"))]
    delivery.to_all(sites, Folder(spark, out))
    monkeypatch.setattr(loading, "copier_to", make_corrupting_copier)
    with pytest.raises(DeliveryError, match="differ"):
        delivery.to_all(sites, Folder(spark, out))
    copy_dir = out / "in box" / "pc" / "incr" / f"day_id={DAY}"
    assert (
        read_output_text(get_shard_dir(copy_dir, "ann"))
        == setex("ann", 2592000, "1") + "\n"
    )
    assert len(list(out.glob("in box/_receipts/*/_SUCCESS"))) == 1


def test_each_inbox_gets_one_exact_copy_of_its_assigned_shards(spark, datasets, out):
    shard_by_uid = {uid: zlib.crc32(uid.encode()) % 10 for uid in ("ann", "bob")}
    assignments = [("east", "ann"), ("west", "ann"), ("west", "bob")]
    data_dir = datasets(
        pc_tags_incr=[(uid, "1", DAY) for uid in shard_by_uid],
        serving_sites=[
            (site, "pc", shard_by_uid[uid], None) for site, uid in assignments * 2
        ],
    )
    for _ in range(2):
        loaded_df = jobs.store_bulk_load(spark, data_dir, str(out), modes="incr")
    expected = [
        (site, "incr", "pc", shard_by_uid[uid], 1, 1) for site, uid in assignments
    ]
    assert collect_rows(loaded_df) == sort_rows(expected)
    assert len(list(out.glob("sites/*/pc/incr/day_id=*/*/*.gz"))) == len(assignments)
    for site, uid in assignments:
        copy_dir = out / "sites" / site / "pc" / "incr" / f"day_id={DAY}"
        (source_file,) = get_shard_dir(out / "incr" / "pc", uid).glob("*.gz")
        assert (
            get_shard_dir(copy_dir, uid) / source_file.name
        ).read_bytes() == source_file.read_bytes()
        assert (copy_dir / "_SUCCESS").exists()


def test_store_sites_use_last_valid_address(spark, datasets):
    # The addresses are made up for this test.
    site_rows = [
        ("west", "pc", 3, address)
        for address in ("old.example:1", "new.example:2", None)
    ]
    (site,) = build_store_sites(Warehouse(spark, datasets(serving_sites=site_rows)))
    assert site == StoreSite("west", {"pc": {3: ("new.example", 2)}})
    with pytest.raises(ValueError, match="no usable address"):
        build_store_sites(Warehouse(spark, datasets(serving_sites=site_rows[2:])))


def test_drift_is_detected_reported_and_repaired(spark, datasets, out):
    expected_ttl = 29 * 86_400
    store_entries = {
        "fine": ("2,1,2", expected_ttl - 86_399),
        "value": ("1,2,", expected_ttl),
        "ttl": ("1,2", expected_ttl + 86_400),
        "left": ("1,2", expected_ttl),
    }
    dump = [
        ("west", 0, "fine", None, None),
        ("west", 1, "x", "1", 1),
        ("west", 0, None, "1", 1),
    ]
    dump += [("west", 0, key, *entry) for key, entry in store_entries.items()]
    tables = {
        "pc_tags_incr": [
            (uid, "1,2", "2024-03-14") for uid in [*store_entries, "gone"]
        ],
        "action_log": [(DAY, action("left", type=9))],
        "serving_sites": [("west", "pc", 0, None), ("west", "app", 1, None)],
    }
    data_dir = datasets(**tables, store_dump=dump)
    drift_df = jobs.store_drift(
        spark, data_dir, str(out), policy=ServingPolicy(shards=1)
    )
    assert collect_rows(drift_df, "store_key", "finding", "kv") == [
        ("gone", "missing", setex("gone", expected_ttl, "1,2")),
        ("left", "surplus", "*2\r\n$3\r\ndel\r\n$4\r\nleft\r"),
        ("ttl", "wrong_ttl", setex("ttl", expected_ttl, "1,2")),
        ("value", "wrong_value", setex("value", expected_ttl, "1,2")),
    ]
    repair_commands = read_output_text(out / "serving_site=west" / "partition_id=0")
    assert sorted(repair_commands.split("*")[1:]) == sorted(
        row.kv[1:] + "\n" for row in drift_df.collect()
    )
    (counts,) = read_report(out)["stores"]
    assert list(counts.values()) == ["west", 0, 4, 4, 1, 1, 1, 1]
    assert collect_rows(quarantine(spark, out), "reason") == [
        ("no_key",),
        ("unlisted_store",),
    ]

    repaired_dump = [
        ("west", 0, uid, "1,2", expected_ttl)
        for uid in ("fine", "value", "ttl", "gone")
    ]
    data_dir = datasets(**tables, store_dump=repaired_dump)
    assert jobs.store_drift(
        spark, data_dir, str(out), policy=ServingPolicy(shards=1)
    ).isEmpty()
    assert subfolders(out) == []


@pytest.mark.parametrize("name", ["pc_tags_upsert", "app_tags_upsert"])
def test_snapshot_upserts_are_incremental_and_idempotent(
    spark, awkward_data, out, name
):
    job = getattr(jobs, name)
    for last_day in ("2024-03-11", None, "2024-03-14"):
        snapshot_df = job(spark, awkward_data, str(out), last_day=last_day)
    assert_matches_reference(snapshot_df, name, awkward_data)
    with pytest.raises(ValueError, match="holds the snapshot"):
        job(spark, awkward_data, str(out), day="2024-03-03")


def test_writes_one_member_list_per_segment(spark, datasets, out):
    profiles = [
        profile("ann", (2, "a", []), (3, "b", [])),
        profile("bob", (1, "a", [])),
    ]
    segments = [
        Segment("both", ["a", "b"], ["b"]),
        Segment("only-a", ["a"], excluded=["b"]),
    ]
    jobs.segment_members(spark, datasets(whole_profiles=profiles), str(out), segments)
    member_lists = {
        name: list(map(json.loads, read_output_lines(out / name)))
        for name in subfolders(out)
    }
    assert member_lists == {
        "list=both": [{"segment": "both", "uid": "ann", "weight": 5}],
        "list=only-a": [{"segment": "only-a", "uid": "bob", "weight": 1}],
    }


def test_writes_one_abandoned_cart_list_per_advertiser(spark, datasets, out):
    cart_events = [action(sid=sid, type=3, url="p") for sid in ("shop", "mall", "sold")]
    log = [(DAY, line) for line in [*cart_events, action(sid="sold", type=4)]]
    jobs.cart_abandoners(spark, datasets(action_log=log), str(out))
    advertiser_by_list = {
        name: json.loads(read_output_text(out / name))["sid"]
        for name in subfolders(out)
    }
    assert advertiser_by_list == {"list=mall": "mall", "list=shop": "shop"}
