"""Prefix and phrase matching implemented as equi-joins.

Each text is expanded into prefixes or n-grams of the lengths found among the keys, which are then
joined to the keys. The cost per text depends on the number of distinct key lengths, not of keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, max_by, struct

from tagloom.functions.columns import evaluate_once
from tagloom.functions.text import words
from tagloom.operators.lookup import Lookup


def match_longest_prefix(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each ``text_id`` to the rule whose key is the longest prefix of its ``page``.

    Returns ``text_id``, ``rule_id`` and ``exact``, which is true if the key equals the page.
    """
    rule_lookup = Lookup(rules.select("match_key", "rule_id"), ["match_key"])
    prefixes = (
        _with_key_lengths(pages, rule_lookup.table, F.length("match_key"))
        .filter("key_length <= length(page)")
        .selectExpr(
            "text_id",
            "key_length",
            "left(page, key_length) AS match_key",
            "key_length = length(page) AS exact",
        )
    )
    longest = max_by(struct("rule_id", "exact"), "key_length").alias("longest")
    return (
        rule_lookup.join(prefixes)
        .groupBy("text_id")
        .agg(longest)
        .select("text_id", "longest.*")
    )


def match_phrase_groups(titles: DataFrame, group_keys: DataFrame) -> DataFrame:
    """Return the distinct ``(text_id, group_id)`` pairs where a group's key occurs in ``title``.

    A key matches if its words appear consecutively in the title. Matching ignores ASCII case and
    the amount of whitespace.
    """
    phrases = (
        group_keys.select(evaluate_once(words("match_key")).alias("words"), "group_id")
        .selectExpr(
            "array_join(words, ' ') AS phrase", "size(words) AS word_count", "group_id"
        )
        .filter("word_count > 0")
    )
    phrase_lookup = Lookup(phrases.distinct(), ["phrase"])
    tokenized_titles = titles.select(
        "text_id", evaluate_once(words("title")).alias("words")
    )
    ngrams = (
        _with_key_lengths(tokenized_titles, phrase_lookup.table, col("word_count"))
        .filter("key_length <= size(words)")
        .selectExpr("*", "explode(sequence(1, size(words) - key_length + 1)) AS start")
        .selectExpr(
            "text_id", "array_join(slice(words, start, key_length), ' ') AS phrase"
        )
    )
    return phrase_lookup.join(ngrams).select("text_id", "group_id").distinct()


def _with_key_lengths(texts: DataFrame, keys: DataFrame, length: Column) -> DataFrame:
    lengths = keys.agg(collect_set(length)).scalar()
    return texts.withColumn("lengths", lengths).withColumn(
        "key_length", explode("lengths")
    )
