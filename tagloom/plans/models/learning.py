"""Shared model utilities: holdout split, token feature hashing and classifier scoring."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, crc32, expr, floor, lit

from tagloom.folders import Folder
from tagloom.sinks.tables import write_report
from tagloom.workspace import materialize, materialize_with_metrics

_HOLDOUT_MODULUS = 5
_SCORE_BINS = 10_000


def is_held_out(key_col: str) -> Column:
    """Return whether the key hashes into the 20% holdout set, which is excluded from training."""
    return crc32(key_col) % _HOLDOUT_MODULUS == 0


def with_token_features(df: DataFrame, tokens_col: str, num_features: int) -> DataFrame:
    """Add binary token ``features``. Hashing keeps model size independent of vocabulary size."""
    hashing_tf = HashingTF(
        inputCol=tokens_col, outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df)


def score_users(
    examples: DataFrame, label_col: str, classifier: LogisticRegression, out: Folder
) -> DataFrame:
    """Train on ``features`` and a boolean ``label_col``, score every uid and report holdout AUC.

    If the training set does not contain both classes, training is skipped and all users score 0.5.
    """
    examples, metrics = materialize_with_metrics(
        examples.select(
            "uid", label_col, is_held_out("uid").alias("held_out"), "features"
        ),
        training_labels=expr(f"collect_set(if(held_out, NULL, {label_col}))"),
    )
    train_df = examples.filter("NOT held_out").withColumn(
        "label", col(label_col).cast("double")
    )
    if len(metrics["training_labels"]) == 2:
        predictions = classifier.fit(train_df).transform(examples)
        scored = predictions.withColumn("score", vector_to_array("probability")[1])
    else:
        scored = examples.withColumn("score", lit(0.5))
    scored = materialize(scored.select("uid", label_col, "held_out", "score"))
    write_report(evaluate_auc(scored.filter("held_out"), label_col), out)
    return scored


def evaluate_auc(scored: DataFrame, label_col: str) -> dict:
    """Return the class counts and ROC AUC, approximated from a fixed-bin score histogram."""
    histogram = scored.groupBy(floor(col("score") * _SCORE_BINS)).agg(
        count_if(label_col), count_if(~col(label_col))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}
