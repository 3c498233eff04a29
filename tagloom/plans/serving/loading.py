"""Deliver the exports to every serving site.

Each site uses separate Spark jobs, and retry delays happen on the driver rather than in tasks, so
a slow or unavailable site does not block the others.
"""

import logging
import time
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    element_at,
    explode,
    lit,
    regexp_extract_all,
    split,
    substring_index,
)

from tagloom.folders import Folder
from tagloom.operators.lookup import Lookup
from tagloom.operators.records import DEFAULT_POLICY, ServingPolicy
from tagloom.plans.serving.exports import MODES
from tagloom.plans.serving.run import validate_modes, write_exports
from tagloom.plans.serving.sites import (
    build_inbox_sites,
    get_latest_stores,
    build_store_sites,
)
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import SNAPSHOT_DAY
from tagloom.sinks.publish import staged_overwrite
from tagloom.sinks.stores import (
    DEFAULT_TRANSFER,
    InboxSite,
    Sender,
    Site,
    TransferPolicy,
    copier_to,
    send_files,
)
from tagloom.sources.shards import describe_files, read_shard_files
from tagloom.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    unique_name,
)

log = logging.getLogger(__name__)

_SHARD_KEYS = ["mode", "channel", "partition_id"]
_RECEIPT_SCHEMA = (
    "site string, mode string, channel string, partition_id int,"
    " records bigint, bytes bigint, checksum bigint, attempts int"
)


class DeliveryError(RuntimeError):
    """Delivery to some sites was incomplete; ``failures`` maps their names to the exceptions."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(f"some sites were not served completely: {failures}")
        self.failures = failures


class Delivery:
    """Delivers a day's ``<mode>/<channel>`` export folders, validating them once for all sites."""

    def __init__(
        self,
        exports: Sequence[Folder],
        day: str,
        transfer: TransferPolicy = DEFAULT_TRANSFER,
    ):
        self.exports = {tuple(export.uri.split("/")[-2:]): export for export in exports}
        self.spark = exports[0].spark
        self.day = day
        self.transfer = transfer
        path_parts = split(substring_index("file", "/", -4), "/")
        export_cols = {"mode": path_parts[0], "channel": path_parts[1]}
        self.files = materialize(describe_files(*exports).withColumns(export_cols))
        self.shards = _compute_shard_totals(self.files)

    def to_all(self, sites: Sequence[Site], receipts_root: Folder) -> DataFrame:
        """Deliver to all sites concurrently and return one receipt row per site and shard.

        Each successful site gets a ``_SUCCESS`` marker for this run, under ``_receipts`` in its
        inbox or under its name in ``receipts_root``. If any site fails, DeliveryError is raised
        after all sites have finished.
        """
        run_id = f"{self.day}-{unique_name()}"

        def deliver_to_site(site: Site) -> list[tuple] | Exception:
            try:
                if isinstance(site, InboxSite):
                    receipt_folder = (
                        Folder(self.spark, site.inbox) / "_receipts" / run_id
                    )
                    shards, attempts = self._fill_inbox(site)
                else:
                    receipt_folder = receipts_root / site.name / run_id
                    shards, attempts = self._load_stores(site)
                receipt_folder.write_note("_SUCCESS")
            except Exception as exc:
                log.error("site %s failed: %r", site.name, exc)
                return exc
            return [
                (site.name, *shard, *totals, attempts)
                for shard, totals in shards.items()
            ]

        results = run_concurrently(
            self.spark, *[partial(deliver_to_site, site) for site in sites]
        )
        site_results = zip([site.name for site in sites], results, strict=True)
        if failures := {
            name: result
            for name, result in site_results
            if isinstance(result, Exception)
        }:
            raise DeliveryError(failures)
        return self.spark.createDataFrame(list(chain(*results)), _RECEIPT_SCHEMA)

    def _due(self, site: Site) -> dict[tuple, tuple]:
        return {
            shard: totals
            for shard, totals in self.shards.items()
            if site.takes(*shard[1:])
        }

    def _load_stores(self, site: Site) -> tuple[dict, int]:
        # Load snapshots first so that newer incremental records overwrite them.
        expected_shards = self._due(site)
        batches = [
            [shard for shard in expected_shards if shard[0] == mode]
            for mode in ("whole", "incr")
        ]
        return expected_shards, max(self._send(batch, site.load) for batch in batches)

    def _fill_inbox(self, site: InboxSite) -> tuple[dict, int]:
        """Overwrite ``<inbox>/<channel>/<mode>/day_id=<day>`` after verifying the staged copies."""
        inbox = Folder(self.spark, site.inbox)
        expected_shards = self._due(site)
        with ExitStack() as stack:
            staging_folders = {
                (mode, channel): stack.enter_context(
                    staged_overwrite(inbox / channel / mode / f"day_id={self.day}")
                )
                for mode, channel in self.exports
            }
            uris = {
                export: folder.escaped_uri for export, folder in staging_folders.items()
            }
            attempts = self._send(list(expected_shards), copier_to(uris))
            received_shards = _get_received_totals(
                [folder for folder in staging_folders.values() if folder.exists()]
            )
            if received_shards != expected_shards:
                raise OSError(f"the copies in {site.inbox} differ from the export")
            for folder in staging_folders.values():
                folder.write_note("_SUCCESS")
        return received_shards, attempts

    def _send(self, shards: list[tuple], sender: Sender) -> int:
        """Send the shards' files, retrying only those that failed, and return the attempt count."""
        if not shards:
            return 1
        folders = [
            self.exports[shard[:2]] / f"partition_id={shard[2]}" for shard in shards
        ]
        contents = read_shard_files(*folders).select("file", "content")
        pending_files = self.files
        for attempt in range(1, self.transfer.attempts + 1):
            if attempt > 1:
                time.sleep(self.transfer.pause_seconds)
            files = Lookup(pending_files, ["file"]).join(contents, stored=True)
            failed_files, metrics = materialize_with_metrics(
                send_files(files, sender, self.transfer).dropna(), error=F.min("error")
            )
            if metrics["error"] is None:
                return attempt
            pending_files = self.files.join(failed_files, "file", "left_semi")
        raise ConnectionError(metrics["error"])


def store_bulk_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    modes: str | Sequence[str] = MODES,
    sites: Sequence[Site] | None = None,
    policy: ServingPolicy = DEFAULT_POLICY,
    transfer: TransferPolicy = DEFAULT_TRANSFER,
    connect: bool = False,
) -> DataFrame:
    """Export a day and deliver its shards to every serving site, with retries and success markers.

    The sites default to those listed in ``serving_sites``. With ``connect`` their stores are loaded
    at the listed addresses. Otherwise no store is contacted, and each site's shards are copied to
    its inbox under ``<out>/sites``. Returns the number of records each store received.
    """
    data = Warehouse(spark, data_dir)
    out = data.output(out_dir, "exports")
    if sites is None:
        sites = (
            build_store_sites(data)
            if connect
            else build_inbox_sites(data, out / "sites")
        )
    return _deliver(data, out, day, modes, sites, policy, transfer).drop(
        "bytes", "checksum"
    )


def site_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    modes: str | Sequence[str] = MODES,
    policy: ServingPolicy = DEFAULT_POLICY,
    transfer: TransferPolicy = DEFAULT_TRANSFER,
) -> DataFrame:
    """Copy a day's exports to each listed site's folder and return delivery metrics per store.

    The folders are under ``<out>/sites``. ``records``, uncompressed ``bytes`` and ``checksum``
    (the sum of the records' CRC-32 values modulo 2^32) are computed from the copies. They are zero
    for a store whose shard is empty.
    """
    data = Warehouse(spark, data_dir)
    out = data.output(out_dir, "exports")
    receipts = _deliver(
        data, out, day, modes, build_inbox_sites(data, out / "sites"), policy, transfer
    )
    stores = get_latest_stores(data).withColumn(
        "mode", explode(lit(validate_modes(modes)))
    )
    store_metrics = stores.join(
        receipts.withColumnRenamed("site", "serving_site"),
        ["serving_site", *_SHARD_KEYS],
        "left",
    )
    return store_metrics.drop("address", "attempts").fillna(0)


def _deliver(
    data: Warehouse,
    out: Folder,
    day: str,
    modes: str | Sequence[str],
    sites: Sequence[Site],
    policy: ServingPolicy,
    transfer: TransferPolicy,
) -> DataFrame:
    exports = [export.folder for export in write_exports(data, out, day, modes, policy)]
    return Delivery(exports, day, transfer).to_all(sites, out / "receipts")


def _get_received_totals(staging_folders: list[Folder]) -> dict[tuple, tuple]:
    if not staging_folders:
        return {}
    path_parts = regexp_extract_all(
        "file", lit("([^/]+)/(?=(?:[^/]+/)?_staging/day_id=)")
    )
    export_cols = {
        "channel": element_at(path_parts, -2),
        "mode": element_at(path_parts, -1),
    }
    return _compute_shard_totals(
        describe_files(*staging_folders).withColumns(export_cols)
    )


def _compute_shard_totals(files: DataFrame) -> dict[tuple, tuple]:
    """Sum records, bytes and checksums by mode, channel and shard; raise OSError on invalid records."""
    totals = files.groupBy(*_SHARD_KEYS).agg(
        F.sum("records"), F.sum("bytes"), F.sum("checksum") % 2**32, F.sum("faults")
    )
    rows = totals.collect()
    if invalid_shards := [row[:3] for row in rows if row[-1]]:
        raise OSError(f"the shards {invalid_shards} hold faulty records")
    return {row[:3]: row[3:-1] for row in rows}
