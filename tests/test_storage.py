"""Tests for sources, output publishing, keyed tables and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from tagloom.folders import Folder
from tagloom.settings import parse_day
from tagloom.sinks.keyed_table import TOMBSTONE_COLUMN, Bucketing, ByDay, KeyedTable
from tagloom.sinks.publish import (
    check_no_overlap,
    staged_overwrite,
    staged_overwrite_days,
)
from tagloom.sinks.retention import find_expired_paths
from tagloom.sinks.text import write_lines
from tagloom.sources.days import Days, build_days_df
from tagloom.sources.lines import (
    line_number_base,
    read_daily_lines,
    read_numbered_lines,
)
from tagloom.workspace import output_folder, shared_folder, run_concurrently
from tests.builders import write_text, read_output_lines
from tests.comparison import collect_rows


@pytest.mark.parametrize(
    "day", ["2024-03-01x", "2024-3-1", "20240301", "2024-02-30", "", None]
)
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        parse_day(day)


def test_reads_plain_and_gzip_files_from_bare_and_hive_style_partitions(
    spark, tmp_path
):
    write_text(tmp_path / "2024-03-01" / "a.log", ["one", ""])
    write_text(tmp_path / "day_id=2024-03-02" / "b.log.gz", ["two"])
    # Deliberately corrupted for this test: the read fails unless this partition is pruned.
    Path(write_text(tmp_path / "2024-03-03" / "c.gz", [])).write_bytes(b"not gzip")
    lines_df = read_daily_lines(spark, str(tmp_path), Days(last="2024-03-02"))
    expected = [("2024-03-01", ""), ("2024-03-01", "one"), ("2024-03-02", "two")]
    assert collect_rows(lines_df, "day_id", "line") == expected
    assert read_daily_lines(spark, str(tmp_path / "2024-03-01")).count() == 2
    assert read_daily_lines(spark, str(tmp_path), Days.only("2024-04-01")).count() == 0


def test_rejects_files_outside_day_partitions(spark, tmp_path):
    write_text(tmp_path / "stray.log", ["one"])
    with pytest.raises(ValueError, match="not a day folder"):
        read_daily_lines(spark, str(tmp_path))


def test_line_numbers_preserve_file_order_across_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(1, 2001)]
    write_text(tmp_path / "a.tsv", lines[:30])
    write_text(tmp_path / "b.tsv", lines[30:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert collect_rows(read_numbered_lines(spark, str(tmp_path))) == list(
            enumerate(lines, 1)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_depend_on_file_and_position_not_splits(spark, tmp_path):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    for day in ("2024-03-01", "2024-03-02"):
        write_text(
            tmp_path / day / "a.log", [str(position) for position in range(1, 1001)]
        )
    position = col("line_no") - line_number_base(expr("day_id || '/a.log'"))
    for session, days, expected_count in [
        (small_split_session, Days(), 2000),
        (spark, Days.only("2024-03-02"), 1000),
    ]:
        lines_df = read_daily_lines(session, str(tmp_path), days, numbered=True)
        assert lines_df.filter(position == col("line")).count() == expected_count


@pytest.mark.parametrize("partition_by", [[], ["day_id"]])
def test_write_lines_respects_file_limit(spark, out, partition_by):
    lines_df = spark.range(500, numPartitions=8).selectExpr(
        "'d' AS day_id", "string(id) AS line"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_lines(lines_df, Folder(spark, out), 3, partition_by)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    folder = out / "day_id=d" if partition_by else out
    assert 1 < len(list(folder.glob("*.gz"))) <= 3
    assert read_output_lines(folder) == sorted(map(str, range(500)))


@pytest.mark.parametrize(("max_files", "files"), [(6, 6), (11, 8)])
def test_write_lines_balances_files_within_each_partition(spark, out, max_files, files):
    lines_df = spark.range(24_000).selectExpr("id % 3 AS day_id", "string(id) AS line")
    write_lines(lines_df, Folder(spark, out), max_files, ["day_id"])
    counts_per_file = (
        spark.read.text(str(out)).groupBy("_metadata.file_path").count().collect()
    )
    assert [row["count"] for row in counts_per_file] == pytest.approx(
        [8000 / files] * 3 * files, rel=0.15
    )


def test_staged_overwrite_keeps_backup_and_preserves_output_on_failure(spark, out):
    for text in ("first", "second"):
        with staged_overwrite(Folder(spark, out)) as staging:
            staging.write_note("note", text)
    with pytest.raises(RuntimeError), staged_overwrite(Folder(spark, out)) as staging:
        staging.write_note("note", "third")
        raise RuntimeError("stopped")
    assert (out / "note").read_text() == "second"
    assert [path.read_text() for path in out.parent.glob("_replaced/out/*/note")] == [
        "first"
    ]


@pytest.mark.parametrize("source", ["in", "in/", "in/part", ".", "other/../in", "i*"])
def test_rejects_output_path_overlapping_input(spark, tmp_path, source):
    (tmp_path / "in").mkdir()
    check_no_overlap(Folder(spark, tmp_path / "input"), [f"{tmp_path}/in"])
    with pytest.raises(ValueError, match="overlaps"):
        check_no_overlap(Folder(spark, tmp_path / "in"), [f"{tmp_path}/{source}"])


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, out):
    expected = {}
    for step in range(6):
        changes = [(key, step, (key + step) % 3 == 0) for key in range(step, step + 4)]
        changes_df = spark.createDataFrame(
            changes, f"key int, value int, {TOMBSTONE_COLUMN} boolean"
        )
        KeyedTable(Folder(spark, out), ["key"], max_parts=2).upsert(
            changes_df, {"step": step}
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        table = KeyedTable(Folder(spark, out), ["key"])
        assert table.progress == {"step": step}
        assert collect_rows(table.read()) == [
            row for row in expected.items() if row[1] is not None
        ]


def count_scanned_rows(df) -> int:
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    df.collect()
    df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = [leaves.apply(i) for i in range(leaves.size())]
    scans = [node for node in nodes if "parquet" in node.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("bucketing", [None, Bucketing("id", per_partition=1)])
def test_small_batch_reads_and_compacts_only_affected_files(spark, out, bucketing):
    session = spark.newSession()
    table = KeyedTable(Folder(session, out), ["id"], max_parts=2, bucketing=bucketing)
    key_df = session.range(7, 8)
    table.upsert(session.range(80_000).withColumn("value", lit(0)))
    initial_files = set(table.read().inputFiles())
    assert len(table.read(key_df).inputFiles()) == 1 < len(initial_files)
    assert 1 <= count_scanned_rows(table.read(key_df)) <= 2000
    for value in (1, 2, 3):
        table.upsert(key_df.withColumn("value", lit(value)))
    assert initial_files < set(table.read().inputFiles())
    assert len(table.read().inputFiles()) == len(initial_files) + 1
    assert collect_rows(table.read().filter("id IN (7, 8)")) == [(7, 3), (8, 0)]


def test_keyed_table_prunes_day_partitions(spark, out):
    table = KeyedTable(
        Folder(spark, out), ["time", "uid"], ByDay.of_seconds("time"), ["uid"]
    )
    df = spark.range(4).selectExpr("id * 86400 AS time", "'ann' AS uid")
    table.upsert(df)
    by_key_df = table.read(df.filter("time = 86400"))
    by_range_df = table.read(df.select("uid"), Days.only("1970-01-02"))
    for result_df in (by_key_df, by_range_df):
        assert collect_rows(result_df) == [(86400, "ann")]
        assert ["day=1970-01-02" in path for path in result_df.inputFiles()] == [True]


def test_writer_deletes_own_expired_parts_and_retention_lists_earlier_ones(spark, out):
    def run_upserts(num_upserts: int) -> KeyedTable:
        table = KeyedTable(Folder(spark, out), ["id"], max_parts=1, retained_versions=0)
        for value in range(num_upserts):
            table.upsert(spark.range(1).withColumn("value", lit(value)))
        return table

    run_upserts(1)
    previous_run_paths = {*out.glob("bucket=*/part-*"), *out.glob("_versions/*.json")}
    table = run_upserts(3)
    assert len(list(out.glob("bucket=*/part-*"))) == 2
    assert {
        Path(path.path) for path in find_expired_paths(Folder(spark, out.parent), 0)
    } == previous_run_paths
    assert collect_rows(table.read()) == [(0, 2)]


@pytest.mark.parametrize(("keep", "expired"), [(0, ["a", "b"]), (1, ["a"]), (2, [])])
def test_replaced_outputs_expire_beyond_retention_count(spark, out, keep, expired):
    for text in "abc":
        with staged_overwrite(Folder(spark, out)) as staging:
            staging.write_note("note", text)
    paths = find_expired_paths(Folder(spark, out.parent), keep)
    assert sorted(path.read_note("note") for path in paths) == expired


@pytest.mark.parametrize("by_day", [False, True])
def test_next_run_recovers_from_interrupted_overwrite(spark, out, monkeypatch, by_day):
    def begin_overwrite():
        folder = Folder(spark, out)
        return (
            staged_overwrite_days(folder, build_days_df(spark, ["d"]))
            if by_day
            else staged_overwrite(folder)
        )

    def exit_before_staging_move(source, target, original_move=Folder.move_to):
        if "_staging" in source.path:
            raise SystemExit
        original_move(source, target)

    with begin_overwrite() as staging:
        (staging / "day_id=d").write_note("note", "first")
    with monkeypatch.context() as patched, pytest.raises(
        SystemExit
    ), begin_overwrite() as staging:
        patched.setattr(Folder, "move_to", exit_before_staging_move)
        (staging / "day_id=d").write_note("note", "second")
    assert not (out / "day_id=d").exists()
    with pytest.raises(RuntimeError), begin_overwrite():
        raise RuntimeError("stopped")
    assert (out / "day_id=d" / "note").read_text() == "first"


def test_failed_upsert_preserves_previous_version(spark, out):
    table = KeyedTable(Folder(spark, out), ["id"])
    table.upsert(spark.range(2).withColumn("value", lit("old")), {"step": 1})
    failing_df = spark.range(4).selectExpr(
        "id", "if(id = 3, raise_error('stopped'), 'new') AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, {"step": 2})
    reopened = KeyedTable(Folder(spark, out), ["id"])
    assert (collect_rows(reopened.read()), reopened.progress) == (
        [(0, "old"), (1, "old")],
        {"step": 1},
    )


def test_default_outputs_use_configured_shared_folder(spark):
    first, second = (output_folder(spark, None, "job") for _ in range(2))
    assert first.path != second.path
    assert first.path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_finishes_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
