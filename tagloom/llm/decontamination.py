"""Detect benchmark contamination in training documents by phrase search in a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    greatest,
    monotonically_increasing_id,
    sort_array,
)

from tagloom.functions.columns import evaluate_once
from tagloom.llm.corpus import KEY_COLUMNS, join_results
from tagloom.llm.positional_index import PositionalIndex, extract_terms
from tagloom.operators.lookup import Lookup
from tagloom.workspace import materialize

WINDOW_WORDS = 13
MIN_OVERLAP_PERCENT = 5


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_OVERLAP_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed row's overlap with ``benchmark`` (``item_id``, ``text``).

    Each item is searched as sliding windows of ``window_words`` terms, or whole if it is shorter.
    Returns ``KEY_COLUMNS``, ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match),
    ``items`` (distinct matched item ids as sorted strings) and ``contaminated`` (whether matches
    cover at least ``min_percent`` of the words). See ``PositionalIndex.search`` for ``slop``.

    Null or empty documents have no words and are clean; null or empty items match nothing. An item
    with a null id counts toward ``n_hit`` but is not listed. Document ids may be null or duplicated.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    phrases = materialize(
        windows.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    matches = materialize(index.search(phrases, slop))
    phrase_items = (
        windows.join(phrases, "terms").select("phrase_id", "item_id").distinct()
    )
    matched_items = (
        Lookup(phrase_items, ["phrase_id"])
        .join(matches, stored=True)
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_set("item_id")).alias("items"))
    )
    overlap_lookup = Lookup(
        _count_matched_words(matches).join(matched_items, KEY_COLUMNS), KEY_COLUMNS
    )
    return (
        overlap_lookup.join(index.documents(), "left")
        .withColumns(
            {"n_hit": expr("nvl(n_hit, 0L)"), "items": expr("nvl(items, array())")}
        )
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` that ``measure_contamination`` flags with the given ``options``."""
    report = measure_contamination(PositionalIndex.build(docs), benchmark, **options)
    return join_results(
        docs, report.filter("contaminated").select(*KEY_COLUMNS).distinct(), "left_anti"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    starts_expr = (
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start"
    )
    return (
        benchmark.select(
            "item_id", evaluate_once(extract_terms(col("text"))).alias("words")
        )
        .filter("size(words) > 0")
        .selectExpr("item_id", "words", starts_expr)
        .selectExpr(
            "string(item_id) AS item_id",
            f"slice(words, start, {window_words}) AS terms",
        )
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words in the union of each document's matched spans."""
    preceding_rows = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "fresh_from", greatest("start", F.max("end").over(preceding_rows))
        )
        .groupBy(*KEY_COLUMNS)
        .agg(expr("sum(greatest(end - fresh_from, 0)) AS n_hit"))
    )
