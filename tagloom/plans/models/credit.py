"""Credit estimation for app devices, since the full export drops devices with no credit value."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from tagloom.operators.records import is_device
from tagloom.plans.models.learning import is_held_out, with_token_features
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import SNAPSHOT_DAY
from tagloom.sinks.tables import write_report
from tagloom.sources.days import Days
from tagloom.workspace import materialize_with_metrics

_LOWEST, _HIGHEST = 0.0, 100.0


def credit_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = SNAPSHOT_DAY,
    num_features: int = 2**15,
) -> DataFrame:
    """Estimate each app device's credit from its tags using ridge regression.

    Tags are hashed into ``num_features`` features. The holdout RMSE is reported alongside that of
    a baseline that always predicts the training mean.
    """
    warehouse = Warehouse(spark, data_dir)
    training_credit = expr("if(held_out, NULL, credit)")
    devices, label_stats = materialize_with_metrics(
        warehouse.tags("app_tags_whole", Days.only(day))
        .filter(is_device())
        .select("zuid", "credit", explode_outer("tags").alias("tag"))
        .groupBy("zuid")
        .agg(F.max("credit").alias("credit"), collect_set("tag").alias("tags"))
        .withColumn("held_out", is_held_out("zuid")),
        mean=coalesce(avg(training_credit), lit((_LOWEST + _HIGHEST) / 2)),
        varies=F.min(training_credit) < F.max(training_credit),
    )
    examples = with_token_features(devices, "tags", num_features)
    training = examples.filter("credit IS NOT NULL AND NOT held_out")
    training_mean = lit(label_stats["mean"])
    if label_stats["varies"]:
        regression = LinearRegression(
            labelCol="credit",
            regParam=0.02,
            standardization=False,
            maxIter=20,
            tol=1e-4,
        )
        predictions = regression.fit(training).transform(examples)
    else:
        predictions = examples.withColumn("prediction", training_mean)
    estimate = greatest(lit(_LOWEST), least(lit(_HIGHEST), "prediction"))
    estimates, metrics = materialize_with_metrics(
        predictions.select("zuid", "credit", "held_out", estimate.alias("estimate")),
        devices=expr("count(if(held_out, credit, NULL))"),
        rmse=_holdout_rmse(col("estimate")),
        baseline_rmse=_holdout_rmse(training_mean),
    )
    write_report(metrics, warehouse.output(out_dir, "credit_estimate"))
    return estimates


def _holdout_rmse(estimate: Column) -> Column:
    return sqrt(avg(when(col("held_out"), F.pow(estimate - col("credit"), 2))))
