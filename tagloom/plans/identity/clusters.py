"""Clusters of cookies seen on the same devices, and their merged profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    length,
    when,
)

from tagloom.functions.text import fingerprint
from tagloom.operators.components import connected_components
from tagloom.operators.lookup import Lookup
from tagloom.operators.profiles import explode_entries, sum_entries
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.tables import write_table
from tagloom.workspace import materialize, run_concurrently

MAX_LINKS = 10


def with_device(actions: DataFrame) -> DataFrame:
    """Replace ``ip`` and ``bfs`` with a ``device`` fingerprint, which is null if either is ''."""
    device = fingerprint(concat_ws(":", length("ip"), "ip", "bfs"))
    has_device = expr("ip <> '' AND bfs <> ''")
    return actions.withColumn("device", when(has_device, device)).drop("ip", "bfs")


def cluster_cookies(cookie_devices: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Return ``uid``, ``cluster_uid`` and ``cluster_size`` for uids linked by a shared device.

    ``cookie_devices`` is a materialized table of distinct ``uid`` and ``device`` pairs. Cookies on
    more than ``max_links`` devices, and devices with more than ``max_links`` cookies, are excluded
    because they do not represent a single person.
    """
    valid_links = links = cookie_devices.dropna()
    for key in ("uid", "device"):
        high_degree_nodes = links.groupBy(key).count().filter(col("count") > max_links)
        valid_links = Lookup(high_degree_nodes, [key]).join(valid_links, "left_anti")
    # An edge from each of a device's few cookies to its smallest uid is enough to connect them.
    cookies = valid_links.groupBy("device").agg(collect_list("uid").alias("uids"))
    edges = cookies.selectExpr("array_min(uids) AS a", "explode(uids) AS b")
    members = materialize(connected_components(edges))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_uid"), count("*").alias("cluster_size")
    )
    assignments = Lookup(clusters, ["component"]).join(members, stored=True)
    return assignments.selectExpr("node AS uid", "cluster_uid", "cluster_size")


def identity_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_links: int = MAX_LINKS,
) -> DataFrame:
    """Cluster cookies linked, directly or transitively, by a shared IP address and browser.

    Writes and returns the uid-to-cluster mapping. Each cluster is identified by its smallest uid.
    """
    warehouse = Warehouse(spark, data_dir)
    cookie_devices = with_device(
        warehouse.actions("uid", "ip", "bfs").filter("uid <> ''")
    )
    cookie_devices = materialize(cookie_devices.distinct())
    users = cookie_devices.select("uid").distinct()
    clusters = users.join(
        cluster_cookies(cookie_devices, max_links), "uid", "left"
    ).selectExpr(
        "uid",
        "coalesce(cluster_uid, uid) AS cluster_uid",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
    return write_table(clusters, warehouse.output(out_dir, "identity_clusters"))


def identity_profiles(
    spark: SparkSession, data_dir: str, max_links: int = MAX_LINKS
) -> DataFrame:
    """Build one profile per cookie cluster, so that interests persist across cookie changes.

    Sums the stored profiles and the tags derived from the log. ``cookies`` counts the cluster's
    uids that contributed to an id.
    """
    warehouse = Warehouse(spark, data_dir)
    actions = warehouse.actions("uid", "sid", "page", "title", "ip", "bfs").filter(
        "uid <> ''"
    )
    actions = materialize(with_device(actions))

    def build_cookie_entries() -> DataFrame:
        log_entries = warehouse.tagger().items(actions)
        log_entries = log_entries.selectExpr(
            "uid", "rule_id", "1L AS weight", "array(sid) AS advs"
        )
        stored_entries = explode_entries(warehouse.user_profiles()).select(
            *log_entries.columns
        )
        return materialize(
            sum_entries(stored_entries.unionByName(log_entries), ["uid"])
        )

    def build_cluster_lookup() -> Lookup:
        cookie_devices = materialize(actions.select("uid", "device").distinct())
        return Lookup(cluster_cookies(cookie_devices, max_links), ["uid"])

    clusters, entries = run_concurrently(
        spark, build_cluster_lookup, build_cookie_entries
    )
    clustered = clusters.join(entries, "left", stored=True).withColumn(
        "cluster_uid", coalesce("cluster_uid", "uid")
    )
    return sum_entries(
        clustered, ["cluster_uid"], count_if("is_first_row").alias("cookies")
    )
