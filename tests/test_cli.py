"""End-to-end CLI tests, from input text files to exported load records."""

import json
from pathlib import Path

import pytest

from tagloom import cli, jobs
from tests.builders import action, profile, write_text, read_output_lines
from tests.comparison import assert_matches_reference


@pytest.fixture
def tagloom(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "command",
    [
        "",
        "daily log",
        "daily log out",
        "daily log out --rules r --dictionary d --day 2024-13-01",
        "whole in",
        "increment whole daily",
        "export 2024-03-10xyz incr --data d --out o",
        "export 2024-03-10 all --data d --out o",
        "export 2024-03-10 incr --data d --out o --writers 0",
        "nightly --data d --out o",
        "run no_such_job --data d --out o",
        "run site_traffic --day 2024-03-10 --data d --out o",
        "run user_top_tags --set place=1 --data d --out o",
        "run user_top_tags --set places --data d --out o",
    ],
)
def test_rejects_invalid_arguments(tagloom, command):
    with pytest.raises(SystemExit) as exc_info:
        tagloom(*command.split())
    assert exc_info.value.code == 2


def test_daily_increment_and_whole_commands_end_to_end(tagloom, tmp_path):
    log_dir = tmp_path / "log"
    old_dir = tmp_path / "sets" / "old"
    daily_dir = tmp_path / "sets" / "daily"
    write_text(
        log_dir / "2024-03-01" / "a",
        [action("ann", url="p"), action("bob", title="a b")],
    )
    write_text(old_dir / "a", [profile("ann", (2, "1", ["mall"]))])
    rules_args = ["--rules", write_text(tmp_path / "rules", ["p\t1"])]
    dictionary_args = ["--dictionary", write_text(tmp_path / "dictionary", ["a+b\t2"])]

    tagloom("daily", log_dir, daily_dir, *rules_args, *dictionary_args)
    tagloom("increment", old_dir, daily_dir, tmp_path / "increment")
    tagloom("whole", tmp_path / "sets", tmp_path / "whole")

    increment = read_output_lines(tmp_path / "increment" / "day_id=2024-03-01")
    assert increment == [profile("ann", (1, "1", ["shop"]))]
    merged = [
        profile("ann", (3, "1", ["mall", "shop"])),
        profile("bob", (1, "2", ["shop"])),
    ]
    assert read_output_lines(tmp_path / "whole") == merged

    tagloom("whole", old_dir, tmp_path / "next", "--base", tmp_path / "whole")
    merged[0] = profile("ann", (5, "1", ["mall", "shop"]))
    assert read_output_lines(tmp_path / "next") == merged


def test_export_accepts_uppercase_mode_and_delivers_files(
    tagloom, awkward_data, tmp_path, out
):
    sites = write_text(
        tmp_path / "sites.json", [json.dumps({"west": str(tmp_path / "inbox")})]
    )
    tagloom(
        "export",
        "2024-03-10",
        "INCR",
        "--data",
        awkward_data,
        "--out",
        out,
        "--sites",
        sites,
    )
    exported, delivered = (
        {path.relative_to(folder).parts for path in folder.rglob("*.gz")}
        for folder in (out, tmp_path / "inbox")
    )
    assert {parts[:2] for parts in exported} == {("incr", "app"), ("incr", "pc")}
    day_partition = "day_id=2024-03-10"
    assert delivered == {
        (channel, mode, day_partition, *rest) for mode, channel, *rest in exported
    }


def test_run_writes_job_result(tagloom, spark, awkward_data, out):
    tagloom(
        "run",
        "serving_delta",
        "--data",
        awkward_data,
        "--out",
        out,
        "--day",
        "2024-03-10",
    )
    assert (out / "output" / "_SUCCESS").exists()
    assert_matches_reference(
        spark.read.parquet(str(out / "result")), "serving_delta", awkward_data
    )


def test_run_passes_parameters_to_job(tagloom, spark, awkward_data, out):
    tagloom(
        "run",
        "user_top_tags",
        "--data",
        awkward_data,
        "--out",
        out,
        "--set",
        "places=2",
    )
    assert {row.place for row in spark.read.parquet(str(out / "result")).collect()} == {
        1,
        2,
    }


def test_all_jobs_are_listed_and_documented_in_readme(capsys):
    cli.main(["list"])
    summaries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert list(summaries) == jobs.__all__
    assert [job for job in summaries if f"`{job}`" not in readme] == []
