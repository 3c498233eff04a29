"""Suggest interest groups for page titles that are missing from the dictionary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
)

from tagloom.functions.text import fingerprint, words
from tagloom.operators.lookup import Lookup
from tagloom.operators.rules import parse_dictionary_pairs
from tagloom.plans.models.learning import is_held_out
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.tables import write_report
from tagloom.workspace import materialize, run_concurrently


def title_group_suggestions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_share: float = 0.05,
) -> DataFrame:
    """Suggest an interest group for each visited title that is not a dictionary key.

    Each word in a title is evidence for the groups of the keys that contain it, and ``score`` is
    the combined confidence. Titles with no known words get the most common group with score 0.
    20% of the keys are held out and treated as unknown, and the holdout accuracy is reported.
    A word-group pair is ignored if fewer than ``min_share`` of the word's keys are in the group.
    """
    data = Warehouse(spark, data_dir)
    pairs = parse_dictionary_pairs(data.dictionary_lines()).withColumnRenamed(
        "match_key", "title"
    )
    pairs = materialize(pairs.withColumn("held_out", is_held_out("title")))
    train_df = pairs.filter("NOT held_out")
    default_group = (
        train_df.groupBy("group_id").count().orderBy(desc("count"), "group_id").first()
    )
    titles = (
        data.actions("title")
        .filter("title <> ''")
        .groupBy("title")
        .agg(count("*").alias("actions"))
        .join(pairs.select("title", "held_out").distinct(), "title", "left")
        .filter("held_out IS NOT FALSE")
        .withColumn("text_id", fingerprint("title"))
    )
    titles, word_evidence = run_concurrently(
        spark,
        lambda: materialize(titles),
        lambda: Lookup(_compute_word_evidence(train_df, min_share), ["word"]),
    )
    top_groups = (
        word_evidence.join(
            titles.select("text_id", _explode_title_words()), stored=True
        )
        .groupBy("text_id", "group_id")
        .agg(expr("1 - exp(sum(log_doubt)) AS score"))
        .groupBy("text_id")
        .agg(F.max(struct("score", "group_id")).alias("best"))
    )
    suggestions = materialize(
        titles.join(top_groups, "text_id", "left").select(
            "title",
            isnotnull("held_out").alias("held_out"),
            "actions",
            coalesce(
                "best.group_id", lit(default_group and default_group.group_id)
            ).alias("group_id"),
            coalesce("best.score", lit(0.0)).alias("score"),
        )
    )
    ground_truth = pairs.selectExpr("title", "group_id", "1D AS is_right")
    test_df = suggestions.filter("held_out").join(
        ground_truth, ["title", "group_id"], "left"
    )
    metrics = test_df.selectExpr(
        "count(*) AS titles", "avg(coalesce(is_right, 0)) AS accuracy"
    )
    write_report(metrics.first().asDict(), data.output(out_dir, "title_suggestions"))
    return suggestions


def _explode_title_words() -> Column:
    return explode(array_distinct(words("title"))).alias("word")


def _compute_word_evidence(train_df: DataFrame, min_share: float) -> DataFrame:
    """Compute log(1 - confidence) per word and group, to be summed in a noisy-OR model."""
    key_words = train_df.select("title").distinct().select(_explode_title_words())
    keys_per_word = Lookup(
        key_words.groupBy("word").agg(count("*").alias("keys")), ["word"]
    )
    counts = (
        train_df.select("group_id", _explode_title_words())
        .groupBy("word", "group_id")
        .count()
    )
    shares = keys_per_word.join(counts).withColumn("share", expr("count / (keys + 1)"))
    return shares.filter(col("share") >= min_share).selectExpr(
        "word", "group_id", "cast(ln(1 - share * share) AS decimal(8,6)) AS log_doubt"
    )
