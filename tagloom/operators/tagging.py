"""Tagging of actions: private rules match on page, public groups match on title."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, lit, sort_array

from tagloom.operators.lookup import Lookup
from tagloom.operators.rules import get_latest_rules, parse_dictionary_pairs

# The action column used as the join key for each rule origin.
MATCHED_COLUMNS = {"private": "page", "public": "title"}


class Tagger:
    """Tags actions using both rule files as one ``origin``, ``match_key``, ``rule_id`` lookup."""

    def __init__(self, rule_lines: DataFrame, dictionary_lines: DataFrame):
        private = get_latest_rules(rule_lines).selectExpr(
            "'private' AS origin", "match_key", "rule_id"
        )
        public = parse_dictionary_pairs(dictionary_lines).selectExpr(
            "'public' AS origin", "match_key", "group_id AS rule_id"
        )
        self._lookup = Lookup(private.unionByName(public), ["origin", "match_key"])

    @property
    def rules(self) -> DataFrame:
        return self._lookup.table

    def items(self, actions: DataFrame) -> DataFrame:
        """Return one row per action and tag, with the rule's columns in place of page and title.

        Both match keys are unpivoted into a single join, so the log is scanned only once.
        """
        return self._lookup.join(_unpivot_match_keys(actions))

    def items_and_rejects(self, parsed: DataFrame) -> DataFrame:
        """Return a parsed log's ``items``, plus a row with a ``rejected`` struct per rejected line.

        Adding ``rejected`` to the grouping keys passes those few rows through an aggregation
        unchanged, so a single scan of the log yields both the result and the quarantine rows.
        """
        flagged = parsed.filter("reason IS DISTINCT FROM 'empty'").withColumns(
            {
                "rejected": expr(
                    "if(reason IS NULL, NULL, struct(line_no, reason, line))"
                ),
                "page": expr("if(reason IS NULL, page, NULL)"),
                "title": expr("if(reason IS NULL, title, NULL)"),
            }
        )
        unpivoted = _unpivot_match_keys(flagged.drop("reason", "line"))
        return self._lookup.join(unpivoted, "left").filter(
            "if(rejected IS NULL, rule_id IS NOT NULL, origin = 'private')"
        )

    def untagged(self, actions: DataFrame) -> DataFrame:
        """Return the actions that match no private rule or public group."""
        unmatched = actions
        for origin, column in MATCHED_COLUMNS.items():
            keyed = unmatched.withColumns(
                {"origin": lit(origin), "match_key": col(column)}
            )
            unmatched = self._lookup.join(keyed, "left_anti")
        return unmatched.select(*actions.columns)


def count_items(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count items per ``keys`` and ``rule_id`` as ``weight``, with distinct sites as ``advs``."""
    return items.groupBy(*keys, "rule_id").agg(
        count("*").alias("weight"), sort_array(collect_set("sid")).alias("advs")
    )


def extract_rejects(df: DataFrame) -> DataFrame:
    """Return the rejected lines in ``df`` as quarantine rows."""
    return df.filter("rejected IS NOT NULL").select("day_id", "rejected.*")


def drop_rejects(df: DataFrame) -> DataFrame:
    return df.filter("rejected IS NULL").drop("rejected")


def _unpivot_match_keys(actions: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{origin}', {column}" for origin, column in MATCHED_COLUMNS.items()
    )
    other_columns = [
        name for name in actions.columns if name not in MATCHED_COLUMNS.values()
    ]
    return actions.selectExpr(
        *other_columns, f"stack(2, {stack_args}) AS (origin, match_key)"
    )
