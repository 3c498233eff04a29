"""A positional inverted index over a corpus, built and searched with built-in Spark functions only.

The index is a Parquet table of postings, each holding a term, a document and a position. It is
partitioned by document, so building it needs no shuffle and even the most frequent term's posting
list is spread across all tasks. Terms are runs of ASCII letters, digits and non-ASCII characters,
with only ASCII letters lowercased.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    transform,
    translate,
    when,
)

from tagloom.llm.corpus import KEY_COLUMNS, select_keyed_docs
from tagloom.operators.lookup import Lookup
from tagloom.operators.membership import bloom_prefilter
from tagloom.sinks.tables import write_table
from tagloom.workspace import materialize, materialize_with_metrics, output_folder

_TERM_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"
_POSTINGS_SCHEMA = "doc_id long, text_key long, position int, term string"
_MATCH_KEY_COLUMNS = ["phrase_id", *KEY_COLUMNS, "origin"]
# Number of a phrase's rarest terms that must align before its other posting lists are read.
_LEADING_TERMS = 2


def extract_terms(text: Column) -> Column:
    """Return the terms of a text in order, or an empty array if the text is null."""
    return transform(_tokenize(text), _fold_ascii_case)


class PositionalIndex:
    """The postings of a corpus. Each document ends with a sentinel posting whose term is null."""

    def __init__(self, stored: DataFrame):
        self.postings = stored.withColumn("id_key", expr("coalesce(doc_id, 0L)"))

    @classmethod
    def build(cls, docs: DataFrame, out_dir: str | None = None) -> PositionalIndex:
        """Index every row of ``docs``, writing to ``out_dir`` or, by default, the shared folder."""
        tokens_with_sentinel = array_append(_tokenize(col("text")), None)
        postings = select_keyed_docs(docs).select(
            "doc_id",
            "text_key",
            posexplode(tokens_with_sentinel).alias("position", "term"),
        )
        output_path = output_folder(docs.sparkSession, out_dir, "postings")
        return cls(
            write_table(
                postings.withColumn("term", _fold_ascii_case(col("term"))), output_path
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``KEY_COLUMNS``, ``doc_id`` and ``n_words`` for each indexed row."""
        sentinels = self.postings.filter("term IS NULL")
        return sentinels.selectExpr(
            *KEY_COLUMNS, "doc_id", "cast(position AS long) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id``, ``KEY_COLUMNS``, ``start`` and ``end`` (exclusive) for each match.

        With ``slop=0``, a phrase's ``terms`` must be consecutive. Otherwise, each term may be up to
        ``slop`` words from its expected position relative to the phrase's rarest term, and the span
        covers all such occurrences. Phrase ids must be unique, and empty phrases never match.
        Duplicate corpus rows match only once.
        """
        terms = self._by_rarity(phrases)
        max_shift = when(col("rarity") == 1, 0).otherwise(slop)
        shifted_terms = terms.withColumn(
            "shift", explode(sequence(-max_shift, max_shift))
        )
        # ``distance`` is an allowed term offset from the phrase's start (``origin``) in a document.
        term_offsets = shifted_terms.selectExpr(
            "phrase_id", "term", "rarity", "length", "offset + shift AS distance"
        )
        candidates, metrics = materialize_with_metrics(
            self._lined_up(term_offsets.filter(col("rarity") <= _LEADING_TERMS)),
            rows=count("*"),
        )
        expected_postings = (
            Lookup(term_offsets, ["phrase_id"])
            .join(candidates, stored=True)
            .withColumn("position", expr("origin + distance"))
        )
        # The Bloom filter drops nearly all postings of non-candidate texts before the shuffle.
        candidate_keys = candidates.select("text_key")
        filtered_postings = bloom_prefilter(
            self.postings.drop("doc_id"),
            col("text_key"),
            candidate_keys,
            metrics["rows"],
        )
        return (
            expected_postings.join(
                filtered_postings.hint("merge"),
                [*KEY_COLUMNS, "position", "term"],
                "left_semi",
            )
            .groupBy(*_MATCH_KEY_COLUMNS)
            .agg(
                expr("count(DISTINCT rarity) = max(length) AS complete"),
                expr("min(position) AS start"),
                expr("max(position) + 1 AS end"),
            )
            .filter("complete")
            .select("phrase_id", *KEY_COLUMNS, "start", "end")
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms rarest first, dropping phrases with a term not in the index."""
        terms = materialize(
            phrases.selectExpr(
                "phrase_id",
                "size(terms) AS length",
                "posexplode(terms) AS (offset, term)",
            )
        )
        query_terms = Lookup(terms.select("term").distinct(), ["term"])
        matching_postings = query_terms.join(
            self.postings.select("term"), "left_semi", stored=True
        )
        terms_with_counts = Lookup(
            matching_postings.groupBy("term").count(), ["term"]
        ).join(terms, stored=True)
        phrase_window = Window.partitionBy("phrase_id")
        return materialize(
            terms_with_counts.withColumn(
                "rarity", row_number().over(phrase_window.orderBy("count", "offset"))
            )
            .withColumn("occurring", count("*").over(phrase_window))
            .filter("occurring = length")
        )

    def _lined_up(self, leading_terms: DataFrame) -> DataFrame:
        """Intersect the leading terms' offset-adjusted posting lists to find candidate starts."""
        hits = Lookup(leading_terms, ["term"]).join(
            self.postings.drop("doc_id"), stored=True
        )
        all_matched_sql = f"bit_count(bit_or(shiftleft(1, rarity))) = least(max(length), {_LEADING_TERMS})"
        return (
            hits.withColumn("origin", expr("position - distance"))
            .groupBy(*_MATCH_KEY_COLUMNS)
            .agg(expr(all_matched_sql).alias("agreed"))
            .filter("agreed")
            .drop("agreed")
        )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_TERM_PATTERN), 0)


def _fold_ascii_case(token: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster but also folds non-ASCII letters, so it is used only for ASCII tokens.
    """
    translated = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(token) == length(token), lower(token)).otherwise(
        translated
    )
