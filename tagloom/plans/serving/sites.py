"""Build serving sites from the store inventory."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tagloom.folders import Folder
from tagloom.functions.text import to_safe_folder_name
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.stores import InboxSite, StoreSite

STORE_KEYS = ["serving_site", "channel", "partition_id"]
MAX_STORES = 100_000


def get_latest_stores(warehouse: Warehouse) -> DataFrame:
    """Return one row per store, with the last non-null ``address`` listed for it."""
    latest_address = expr(
        "max_by(address, line_no) FILTER (WHERE address IS NOT NULL) AS address"
    )
    return warehouse.serving_sites().groupBy(*STORE_KEYS).agg(latest_address)


def build_inbox_sites(warehouse: Warehouse, inbox_root: Folder) -> list[InboxSite]:
    """Build an ``InboxSite`` per listed site, each with its own folder under ``inbox_root``."""
    shards_by_site = defaultdict(set)
    for store in _collect_stores(warehouse):
        shards_by_site[store.serving_site, store.folder].add(
            (store.channel, store.partition_id)
        )
    return [
        InboxSite(name, (inbox_root / folder).uri, shards)
        for (name, folder), shards in shards_by_site.items()
    ]


def build_store_sites(warehouse: Warehouse) -> list[StoreSite]:
    """Build a ``StoreSite`` per listed site; raise ValueError if an address is not host:port."""
    addresses_by_site = defaultdict(lambda: defaultdict(dict))
    for store in _collect_stores(warehouse):
        host, _, port = (store.address or "").rpartition(":")
        if not (host and port.isdecimal()):
            raise ValueError(
                f"the store {store[: len(STORE_KEYS)]} has no usable address"
            )
        addresses_by_site[store.serving_site][store.channel][store.partition_id] = (
            host,
            int(port),
        )
    return [StoreSite(name, dict(stores)) for name, stores in addresses_by_site.items()]


def _collect_stores(warehouse: Warehouse) -> list:
    stores_df = get_latest_stores(warehouse).withColumn(
        "folder", to_safe_folder_name(col("serving_site"))
    )
    stores = stores_df.take(MAX_STORES + 1)
    if len(stores) > MAX_STORES:
        raise ValueError(f"more than {MAX_STORES} stores are listed")
    return stores
