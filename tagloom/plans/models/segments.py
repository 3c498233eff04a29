"""Cluster users into interest segments by their profile ids."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tagloom.operators.lookup import Lookup
from tagloom.plans.models.learning import with_token_features
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.tables import write_table
from tagloom.workspace import materialize


def user_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_clusters: int = 20,
    num_features: int = 2**13,
) -> DataFrame:
    """Cluster users into interest segments with k-means on L2-normalized id vectors.

    K-means runs on ids hashed into ``num_features`` dimensions, which bounds the centroid size.
    The centroids are then recomputed over the original ids, written out, and used to compute each
    user's ``distance`` from their centroid.
    """
    data = Warehouse(spark, data_dir)
    assignments = materialize(
        _assign_clusters(materialize(data.id_sets()), num_clusters, num_features)
    )
    coordinates = assignments.selectExpr(
        "uid",
        "cluster_id",
        "1 / sqrt(size(ids)) AS coordinate",
        "explode(ids) AS rule_id",
    )
    sums = coordinates.groupBy("cluster_id", "rule_id").agg(
        F.sum("coordinate").alias("total")
    )
    cluster_sizes = Lookup(assignments.groupBy("cluster_id").count(), ["cluster_id"])
    centroids = cluster_sizes.join(sums).selectExpr(
        "cluster_id", "rule_id", "total / count AS mean"
    )
    centroids = write_table(centroids, data.output(out_dir, "cluster_means"))

    # For a unit vector x, |x - m|^2 = 1 - 2 x.m + |m|^2, so only its non-zero entries are needed.
    squared_norms = centroids.groupBy("cluster_id").agg(
        expr("sum(mean * mean) AS squared_length")
    )
    dot_products = (
        Lookup(centroids, ["cluster_id", "rule_id"])
        .join(coordinates, stored=True)
        .groupBy("uid", "cluster_id")
        .agg(expr("sum(coordinate * mean) AS product"))
    )
    distance = "sqrt(greatest(1 - 2 * product + squared_length, 0)) AS distance"
    return (
        Lookup(squared_norms, ["cluster_id"])
        .join(dot_products)
        .selectExpr("uid", "cluster_id", distance)
    )


def _assign_clusters(
    id_sets: DataFrame, num_clusters: int, num_features: int
) -> DataFrame:
    if id_sets.isEmpty():
        return id_sets.withColumn("cluster_id", lit(0))
    normalizer = Normalizer(inputCol="features", outputCol="vector")
    vectors = normalizer.transform(with_token_features(id_sets, "ids", num_features))
    k_means = KMeans(
        k=num_clusters,
        featuresCol="vector",
        predictionCol="cluster_id",
        maxIter=10,
        seed=1,
    )
    return k_means.fit(vectors).transform(vectors).select("uid", "ids", "cluster_id")
