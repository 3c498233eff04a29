"""Tag the action log by exact page and title, URL prefix, keyword or search phrase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, countDistinct, count_if

from tagloom.functions.columns import evaluate_once
from tagloom.functions.text import fingerprint
from tagloom.functions.urls import extract_search_phrase
from tagloom.operators.lookup import Lookup
from tagloom.operators.matching import match_longest_prefix, match_phrase_groups
from tagloom.operators.rules import get_latest_rules, parse_dictionary_pairs
from tagloom.plans.warehouse import Warehouse
from tagloom.workspace import materialize


def tag_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each log line's tags and their origins, to trace a profile back to the log."""
    warehouse = Warehouse(spark, data_dir)
    items = warehouse.tagger().items(
        warehouse.actions("line_no", "day_id", "uid", "sid", "page", "title")
    )
    return items.select("line_no", "origin", "rule_id", "day_id", "uid", "sid")


def tag_by_url_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag users by the private rule whose key is the longest prefix of each page they viewed.

    One rule can then cover a whole section of a site. ``exact_hits`` counts the actions whose
    page matches the key exactly.
    """
    warehouse = Warehouse(spark, data_dir)
    views, pages = _views_and_texts(warehouse, "page")
    rule_lookup = Lookup(
        match_longest_prefix(pages, get_latest_rules(warehouse.rule_lines())),
        ["text_id"],
    )
    return (
        rule_lookup.join(views, stored=True)
        .groupBy("uid", "rule_id")
        .agg(count("*").alias("weight"), count_if("exact").alias("exact_hits"))
    )


def tag_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag users by the dictionary phrases found anywhere in the titles of the pages they viewed.

    An action counts once per group, even if its title contains several of the group's keys.
    """
    warehouse = Warehouse(spark, data_dir)
    views, titles = _views_and_texts(warehouse, "title")
    group_lookup = Lookup(
        match_phrase_groups(
            titles, parse_dictionary_pairs(warehouse.dictionary_lines())
        ),
        ["text_id"],
    )
    tagged_views = group_lookup.join(views, stored=True)
    return tagged_views.groupBy("uid", "group_id").agg(count("*").alias("weight"))


def tag_by_search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag users by the referrer search phrases that match a dictionary key.

    ``weight`` counts the matching actions and ``phrases`` counts their distinct phrases.
    """
    warehouse = Warehouse(spark, data_dir)
    group_lookup = Lookup(
        parse_dictionary_pairs(warehouse.dictionary_lines()), ["match_key"]
    )
    searches = (
        warehouse.actions("uid", "ref")
        .filter(col("ref").contains("q="))
        .select("uid", evaluate_once(extract_search_phrase("ref")).alias("match_key"))
    )
    return (
        group_lookup.join(searches)
        .groupBy("uid", "group_id")
        .agg(count("*").alias("weight"), countDistinct("match_key").alias("phrases"))
    )


def _views_and_texts(warehouse: Warehouse, column: str) -> tuple[DataFrame, DataFrame]:
    """Return the user views and the deduplicated texts, so that each text is matched only once."""
    views = materialize(
        warehouse.actions("uid", column).withColumn("text_id", fingerprint(column))
    )
    return views.select("uid", "text_id"), views.select("text_id", column).distinct()
