"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, least

from tagloom.operators.lookup import Lookup
from tagloom.workspace import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` id, given undirected edges ``a``, ``b``.

    In each iteration, every node picks the lowest-hash node among itself and its neighbours as its
    leader, and edges are rewritten to connect the leaders. The graph shrinks by a constant factor
    each time, so even a chain takes O(log n) iterations. Nodes with only self-loops are omitted.
    """
    leader_lookups = []
    while True:
        edges, metrics = materialize_with_metrics(
            edges.filter("a <> b"), edges=count("*")
        )
        if not metrics["edges"]:
            break
        leader_lookups.append(
            Lookup(_choose_leaders(edges, seed=len(leader_lookups)), ["node"])
        )
        edges = _contract_edges(edges, leader_lookups[-1])

    components = leader_lookups.pop().table if leader_lookups else edges
    for leaders in reversed(leader_lookups):
        component_lookup = Lookup(components.toDF("leader", "component"), ["leader"])
        joined = component_lookup.join(leaders.table, "left", stored=True)
        components = joined.selectExpr("node", "coalesce(component, leader)")
    return components.toDF("node", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        expr(f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)")
        for endpoint in "ab"
    )
    return (
        edges.select(explode(array("a", "b")).alias("node"), least(a, b).alias("offer"))
        .groupBy("node")
        .agg(F.min("offer")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    for endpoint in "ab":
        with_leader = leaders.join(edges.withColumnRenamed(endpoint, "node"))
        edges = with_leader.drop("node").withColumnRenamed("leader", endpoint)
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
