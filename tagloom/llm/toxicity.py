"""Score toxicity with a linear model on naive Bayes features (Wang and Manning, 2012).

Each text is represented by the set of character 3- to 8-grams of its lowercased words, including
word boundaries, hashed into buckets. A feature's value is its log-count ratio: the log of how much
more likely it is in toxic text than in clean text. Logistic regression on these values is penalised
least where naive Bayes already finds evidence, and corrects for overlapping n-grams.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exp,
    expr,
    from_json,
    lit,
    log,
    log1p,
    size,
)
from pyspark.sql.types import StructField, StructType

from tagloom.llm.batches import Rows, map_partitions, batch_to_rows
from tagloom.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_docs,
    to_valid_unicode,
    join_results,
)
from tagloom.llm.hashing import to_code_points, sorted_distinct
from tagloom.workspace import materialize_with_metrics

THRESHOLD = 0.3
MAX_FEATURES = 1 << 15
MIN_EVIDENCE = 15.0
MIN_LOG_RATIO = 1.0
REGULARISATION = 0.005
ITERATIONS = 25
MAX_LABELS = 1_000_000

_MAX_NGRAM_LENGTH = 8
_BUCKET_BITS = 22
_NUM_COUNT_SLICES = 1024
_BUCKETS_PER_SLICE = (1 << _BUCKET_BITS) // _NUM_COUNT_SLICES
_VALUES_PER_TASK = 1 << 21
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_COUNTS_SCHEMA = (
    "slice int, n_clean long, n_toxic long,"
    " bucket array<long>, clean array<long>, toxic array<long>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: a text's log-odds are ``intercept`` plus the ``weights`` of its ``buckets``."""

    buckets: list[int]
    weights: list[float]
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_features: int = MAX_FEATURES,
    min_evidence: float = MIN_EVIDENCE,
    min_log_ratio: float = MIN_LOG_RATIO,
    regularisation: float = REGULARISATION,
    iterations: int = ITERATIONS,
    max_labels: int = MAX_LABELS,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Larger label sets are downsampled to about ``max_labels`` by id hash. The default is small
    enough to broadcast, so training shuffles no text regardless of corpus size.

    Feature selection keeps the top ``max_features`` buckets by G statistic, requiring a statistic
    of at least ``min_evidence`` and an absolute log-count ratio of at least ``min_log_ratio``.
    With many labels, even common n-grams pass the G-test and would make the features dense.

    If no bucket qualifies, e.g. when a class is missing, the model always predicts the smoothed
    fraction of toxic labels (0.05 with no labels). Labels with a null in either column are ignored.
    A document with multiple labels is toxic if any of them is toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = (
        valid_labels.filter(
            f"pmod(xxhash64(bigint(doc_id)), {max(valid_labels.count(), 1)}) < {max_labels}"
        )
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(expr("max(int(boolean(toxic))) AS toxic"))
    )
    examples = join_results(
        docs.select("doc_id", "text"), doc_labels, "inner", ["doc_id"]
    ).select("found.toxic", to_valid_unicode("doc.text"))
    partial_counts = map_partitions(
        examples, _count_partition_buckets, _COUNTS_SCHEMA
    ).repartition("slice")
    bucket_counts, class_counts = materialize_with_metrics(
        map_partitions(partial_counts, _merge_counts, _COUNTS_SCHEMA),
        clean=expr("coalesce(sum(n_clean), 0)"),
        toxic=expr("coalesce(sum(n_toxic), 0)"),
    )
    ratios = {}
    if all(class_counts.values()):
        candidates = _compute_log_count_ratios(bucket_counts, **class_counts).filter(
            (col("evidence") >= min_evidence) & (F.abs("ratio") >= min_log_ratio)
        )
        top_features = candidates.orderBy(desc("evidence"), "bucket").take(max_features)
        ratios = {row.bucket: row.ratio for row in top_features}
    if not ratios:
        return ToxicityModel(
            [],
            [],
            math.log((class_counts["toxic"] + 0.05) / (class_counts["clean"] + 0.95)),
        )
    buckets = list(ratios)
    scales = np.array(list(ratios.values()))
    # Standardising the features would undo their scaling.
    estimator = LogisticRegression(
        regParam=regularisation, maxIter=iterations, standardization=False
    )
    lr_model = estimator.fit(_build_scaled_features(examples, buckets, scales))
    weights = lr_model.coefficients.toArray() * scales
    return ToxicityModel(buckets, weights.tolist(), lr_model.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``KEY_COLUMNS``, ``doc_id``, probability ``score`` and ``predicted`` (0 or 1) per row.

    The score depends only on the text. Null or empty text is scored from the intercept alone.
    """
    scored = select_keyed_docs(docs).select(
        *KEY_COLUMNS, "doc_id", _predict_probability(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows scoring below ``threshold``, in a single pass with no shuffle."""
    return docs.filter(_predict_probability(model) < threshold)


def _predict_probability(model: ToxicityModel) -> Column:
    """Return a column with the probability that the row's ``text`` is toxic."""
    buckets = np.array(model.buckets, int)
    weights = np.array(model.weights)

    def sum_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_index = _build_feature_index(buckets)
        for batch in batches:
            rows = batch_to_rows(pa.table({"text": batch}))
            yield pa.array(
                [
                    weights[_extract_features(text, feature_index)].sum()
                    for (text,) in rows
                ],
                "double",
            )

    # Mark as nondeterministic so a downstream filter doesn't rerun the UDF in a second Python worker.
    sum_weights_udf = arrow_udf(sum_weights, "double").asNondeterministic()
    return 1 / (
        1 + exp(-(model.intercept + sum_weights_udf(to_valid_unicode("string(text)"))))
    )


def _compute_log_count_ratios(
    bucket_counts: DataFrame, clean: int, toxic: int
) -> DataFrame:
    total = clean + toxic
    clean_rate = col("clean") / clean
    toxic_rate = col("toxic") / toxic
    overall_rate = (col("clean") + col("toxic")) / total
    gain = (
        total * _binary_entropy(overall_rate)
        - clean * _binary_entropy(clean_rate)
        - toxic * _binary_entropy(toxic_rate)
    )
    # Smooth both rates with the same prior to avoid biasing rare n-grams towards the minority class.
    prior = 2 / total
    return bucket_counts.selectExpr("inline(arrays_zip(bucket, clean, toxic))").select(
        "bucket",
        log((toxic_rate + prior) / (clean_rate + prior)).alias("ratio"),
        (2 * gain).alias("evidence"),
    )


def _binary_entropy(p: Column) -> Column:
    return coalesce(-p * log(p) - (1 - p) * log1p(-p), lit(0.0))


def _build_scaled_features(
    examples: DataFrame, buckets: list[int], scales: np.ndarray
) -> DataFrame:
    def featurize(rows: Rows) -> Rows:
        feature_index = _build_feature_index(buckets)
        for toxic, text in rows:
            indices = _extract_features(text, feature_index)
            yield toxic, indices, scales[indices]

    sparse = map_partitions(
        examples, featurize, "label int, indices array<int>, values array<double>"
    )
    # Parsing JSON is the only way to build a sparse vector with built-in functions.
    fields = f"struct(0 AS type, {len(buckets)} AS size, indices, values)"
    parsed = from_json(
        expr(f"to_json(named_struct('features', {fields}))"),
        StructType([StructField("features", VectorUDT())]),
    )
    vectors, metrics = materialize_with_metrics(
        sparse.select(
            "label", parsed["features"].alias("features"), size("indices").alias("n")
        ),
        values=expr("sum(n + 1)"),
    )
    # Coalesce: every iteration visits every partition, and the scan leaves few labelled rows in each.
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    return vectors.drop("n").coalesce(
        max(parallelism, metrics["values"] // _VALUES_PER_TASK)
    )


def _count_partition_buckets(rows: Rows) -> Rows:
    """Count the clean and toxic texts in a partition, in total and per bucket."""
    class_counts = np.zeros(2, int)
    doc_freqs = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for toxic, text in rows:
        class_counts[toxic] += 1
        # NumPy increments a repeated index only once, so each text counts once per bucket.
        doc_freqs[toxic][_buckets(text)] += 1
    return _slice_counts(class_counts, doc_freqs)


def _merge_counts(slices: Rows) -> Rows:
    totals = defaultdict(
        lambda: (np.zeros(2, int), np.zeros((2, _BUCKETS_PER_SLICE), int))
    )
    for slice_id, n_clean, n_toxic, buckets, clean, toxic in slices:
        class_counts, doc_freqs = totals[slice_id]
        class_counts += n_clean, n_toxic
        doc_freqs[:, buckets - slice_id * _BUCKETS_PER_SLICE] += clean, toxic
    for slice_id, (class_counts, doc_freqs) in totals.items():
        (nonzero,) = doc_freqs.any(axis=0).nonzero()
        yield slice_id, *class_counts, nonzero + slice_id * _BUCKETS_PER_SLICE, *doc_freqs.take(
            nonzero, axis=1
        )


def _slice_counts(class_counts: np.ndarray, doc_freqs: np.ndarray) -> Rows:
    """Split counts by bucket range for parallel aggregation. Slice 0 carries the class counts."""
    (nonzero,) = (doc_freqs[0] | doc_freqs[1]).nonzero()
    split_points = nonzero.searchsorted(
        np.arange(1, _NUM_COUNT_SLICES) * _BUCKETS_PER_SLICE
    )
    for slice_id, buckets in enumerate(np.split(nonzero, split_points)):
        if len(buckets) or not slice_id:
            yield slice_id, *(class_counts * (slice_id == 0)), buckets, *doc_freqs[
                :, buckets
            ].astype(int, "C")


def _buckets(text: str) -> np.ndarray:
    code_points = to_code_points(f" {text.lower()} ")
    is_alnum = np.strings.isalnum(code_points.view("<U1"))
    code_points = np.where(is_alnum, code_points, ord(" "))
    hashes = (code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]) * _HASH_MULTIPLIER
    within_word = np.ones(len(hashes), bool)
    ngram_hashes = []
    for length in range(3, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        within_word = within_word[:-1] & is_alnum[length - 2 : -1]
        ngram_hashes.append(hashes.compress(within_word))
    return np.concatenate(ngram_hashes, dtype=np.int64) >> 32 - _BUCKET_BITS


def _build_feature_index(buckets: list[int] | np.ndarray) -> np.ndarray:
    feature_index = np.full(1 << _BUCKET_BITS, -1, np.int32)
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _extract_features(text: str, feature_index: np.ndarray) -> np.ndarray:
    indices = feature_index.take(_buckets(text))
    return sorted_distinct(indices[indices >= 0])
