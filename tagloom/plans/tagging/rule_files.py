"""Load the rule files as tables, to inspect the tagger's effective rules."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.rules import get_latest_rules, parse_dictionary_pairs
from tagloom.plans.warehouse import Warehouse


def private_rules_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each page's rule, the line that set it and how many earlier lines it overrides."""
    return get_latest_rules(Warehouse(spark, data_dir).rule_lines())


def group_dict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the public dictionary's distinct pairs of decoded key and interest group."""
    return parse_dictionary_pairs(Warehouse(spark, data_dir).dictionary_lines())
