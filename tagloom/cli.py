"""Command-line interface. Run ``python -m tagloom COMMAND`` or ``spark-submit __main__.py``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tagloom import jobs
from tagloom.folders import Folder
from tagloom.operators.records import DEFAULT_POLICY, ServingPolicy
from tagloom.plans.profiles.daily import run_daily
from tagloom.plans.profiles.increment import run_increment
from tagloom.plans.profiles.whole import run_whole
from tagloom.plans.serving.exports import MODES
from tagloom.plans.warehouse import Warehouse
from tagloom.session import build_session
from tagloom.settings import parse_day
from tagloom.sinks.retention import find_expired_paths
from tagloom.sinks.stores import (
    DEFAULT_TRANSFER,
    InboxSite,
    Site,
    StoreSite,
    TransferPolicy,
)
from tagloom.sinks.tables import write_table
from tagloom.sources.days import ALL_DAYS, Days
from tagloom.streaming.feeds import BATCH_BYTES
from tagloom.streaming.following import STREAMING_JOBS, follow


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid arguments exit with status 2 before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for job in jobs.__all__:
            print(f"{job}: {inspect.getdoc(getattr(jobs, job)).splitlines()[0]}")
        return
    if options.command == "run":
        if unknown := sorted(
            set(_get_job_settings(options)) - set(_get_job_parameters(options.job))
        ):
            parser.error(f"{options.job} takes no {', '.join(unknown)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tagloom").setLevel(logging.INFO)
    options.handler(build_session(f"tagloom {options.command}"), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagloom", description="Tag visitors and serve the tags."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    daily_cmd = add_command("daily", _run_daily)
    daily_cmd.add_argument(
        "log", help="folder of the log's day folders, or one of them"
    )
    daily_cmd.add_argument("out")
    daily_cmd.add_argument("--rules", required=True, help="the private rule file")
    daily_cmd.add_argument(
        "--dictionary", required=True, help="the public dictionary file"
    )
    daily_cmd.add_argument(
        "--day", dest="days", type=Days.only, default=ALL_DAYS, metavar="DAY"
    )

    whole_cmd = add_command("whole", _run_whole)
    whole_cmd.add_argument(
        "profiles", nargs="+", help="folders of profile text, read recursively"
    )
    whole_cmd.add_argument("out")
    whole_cmd.add_argument(
        "--base", help="an earlier output of this command, to merge them into"
    )

    incr_cmd = add_command("increment", _run_increment)
    incr_cmd.add_argument("whole")
    incr_cmd.add_argument("daily")
    incr_cmd.add_argument("out")
    incr_cmd.add_argument(
        "--day", dest="days", type=Days.only, default=ALL_DAYS, metavar="DAY"
    )

    export_cmd = add_command("export", _run_export)
    export_cmd.add_argument("day", type=_parse_day_arg)
    export_cmd.add_argument("mode", type=str.lower, choices=MODES)
    export_cmd.add_argument(
        "--sites", type=_load_sites, help="JSON file of the sites to load"
    )
    export_cmd.add_argument(
        "--writers", type=_parse_positive_int, help="the most files per shard"
    )
    export_cmd.add_argument(
        "--rate",
        type=_parse_positive_int,
        default=DEFAULT_TRANSFER.kib_per_second,
        help="KiB/s per site",
    )

    ingest_cmd = add_command("ingest", _run_ingest)
    ingest_cmd.add_argument("days", type=Days.only, metavar="day")

    nightly_cmd = add_command("nightly", _run_nightly)
    nightly_cmd.add_argument("day", type=_parse_day_arg)

    follow_cmd = add_command("follow", _run_follow)
    follow_cmd.add_argument("table", choices=sorted(STREAMING_JOBS))
    follow_cmd.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    follow_cmd.add_argument(
        "--batch-bytes", type=_parse_positive_int, default=BATCH_BYTES
    )

    expired_cmd = add_command("expired", _run_expired)
    expired_cmd.add_argument("folder", help="searched recursively for outputs")
    expired_cmd.add_argument(
        "--keep", type=int, default=1, help="earlier versions to keep of each"
    )

    subparsers.add_parser("list", help="Say what each job does.")

    run_cmd = add_command("run", _run_job)
    run_cmd.add_argument(
        "job", choices=jobs.__all__, metavar="JOB", help="see the list command"
    )
    run_cmd.add_argument("--day", type=_parse_day_arg)
    run_cmd.add_argument(
        "--set", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )

    for cmd in (export_cmd, ingest_cmd, nightly_cmd, follow_cmd, run_cmd):
        cmd.add_argument("--data", required=True, help="folder of the input datasets")
        cmd.add_argument("--out", required=True)
    return parser


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build one profile per user per day from the log."""
    run_daily(
        spark, options.log, options.rules, options.dictionary, options.out, options.days
    )


def _run_whole(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge profile datasets into one whole profile per user."""
    run_whole(spark, options.profiles, options.out, base_path=options.base)


def _run_increment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Select the daily profiles of users present in the whole profile dataset."""
    run_increment(spark, options.whole, options.daily, options.out, options.days)


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a day's app and browser tags as shards, and optionally load them."""
    job_args = (spark, options.data, options.out, options.day, [options.mode])
    policy = DEFAULT_POLICY
    if options.writers:
        policy = ServingPolicy(
            incr_writers=options.writers, whole_writers=options.writers
        )
    if options.sites:
        transfer_policy = TransferPolicy(kib_per_second=options.rate)
        summary_df = jobs.store_bulk_load(
            *job_args, options.sites, policy, transfer_policy
        )
    else:
        summary_df = jobs.export_run(*job_args, policy)
    summary_df.orderBy(*summary_df.columns).show(1000, truncate=False)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse one day of logs into the typed actions table."""
    jobs.log_ingest(spark, options.data, options.out, options.days)


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run or resume the nightly pipeline for one day, from raw logs to load records."""
    jobs.nightly_run(spark, options.data, options.out, options.day)


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in the data folder."""
    query = follow(
        spark,
        options.table,
        options.data,
        options.out,
        options.every,
        options.batch_bytes,
    )
    query.awaitTermination()


def _run_expired(spark: SparkSession, options: argparse.Namespace) -> None:
    """List expired paths from previous runs that are safe to delete."""
    for path in find_expired_paths(Folder(spark, options.folder), options.keep):
        print(path.uri)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job, writing its files to OUT/output and its result to OUT/result as Parquet."""
    output_root = Warehouse(spark, options.data).output(options.out, options.job)
    settings = _get_job_settings(options)
    if "out_dir" in _get_job_parameters(options.job):
        settings["out_dir"] = (output_root / "output").path
    write_table(
        getattr(jobs, options.job)(spark, options.data, **settings),
        output_root / "result",
    )


def _get_job_parameters(job: str) -> Sequence[str]:
    """Return a job's parameter names, excluding the session and the data folder."""
    return list(inspect.signature(getattr(jobs, job)).parameters)[2:]


def _get_job_settings(options: argparse.Namespace) -> dict[str, Any]:
    return dict(options.set) | ({"day": options.day} if options.day else {})


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("expected a positive number")
    return int(text)


def _parse_day_arg(text: str) -> str:
    try:
        return parse_day(text).isoformat()
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _load_sites(path: str) -> list[Site]:
    """Load a JSON map of site name to an inbox URI or per-channel shard ``[host, port]`` pairs."""
    site_config = json.loads(Path(path).read_text(encoding="utf-8"))
    return [_build_site(name, target) for name, target in site_config.items()]


def _build_site(name: str, target: str | dict) -> Site:
    if isinstance(target, str):
        return InboxSite(name, target)
    return StoreSite(
        name, {channel: dict(enumerate(stores)) for channel, stores in target.items()}
    )
