"""Access to the input datasets of all jobs, resolved by name within one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, sort_array

from tagloom.folders import Folder
from tagloom.operators import profile_text
from tagloom.operators.actions import OPT_OUT, parse_actions, select_columns
from tagloom.operators.profiles import explode_entries
from tagloom.operators.tagging import Tagger
from tagloom.sinks.publish import check_no_overlap
from tagloom.sources.days import ALL_DAYS, Days, partition_values
from tagloom.sources.lines import (
    get_day_fingerprints,
    read_daily_lines,
    read_lines,
    read_numbered_lines,
    rebalance_lines,
)
from tagloom.sources.tables import STORE_SCHEMAS, TAG_SCHEMAS, read_tag_table
from tagloom.workspace import output_folder

DATASETS = (
    "action_log",
    "private_rules",
    "group_dict",
    "tag_lists",
    "daily_profiles",
    "whole_profiles",
    *TAG_SCHEMAS,
    *STORE_SCHEMAS,
)
INGESTED_ACTIONS = "actions"
# Metadata file in each ingested day partition that records the fingerprint of its source log.
SOURCE_METADATA_FILE = "_source"


def read_tagger(spark: SparkSession, rules_path: str, dictionary_path: str) -> Tagger:
    return Tagger(
        read_numbered_lines(spark, rules_path), read_lines(spark, dictionary_path)
    )


class Warehouse:
    """A directory that stores each dataset as ``<name>.parquet`` or plain files in ``<name>``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def path(self, dataset: str) -> str:
        parquet_dir = self.folder / f"{dataset}.parquet"
        return (
            parquet_dir.path if parquet_dir.exists() else (self.folder / dataset).path
        )

    def output(self, out_dir: str | None, job: str) -> Folder:
        """Return ``out_dir``, which must not overlap a dataset, or a new directory for ``job``."""
        out = output_folder(self.spark, out_dir, job)
        if out_dir is not None:
            check_no_overlap(out, map(self.path, DATASETS))
        return out

    def log_lines(self, days: Days = ALL_DAYS, numbered: bool = False) -> DataFrame:
        """Read the raw action log with enough partitions to parse it on all cores."""
        return rebalance_lines(
            read_daily_lines(self.spark, self.path("action_log"), days, numbered)
        )

    def actions(self, *columns: str) -> DataFrame:
        """Return the requested columns for every action in the log.

        Days already ingested into ``actions`` are read from that typed table, which allows column
        pruning. The raw log is parsed only for the remaining days and for days whose log has
        changed since ingestion.
        """
        table = self.folder / INGESTED_ACTIONS
        ingested_days = self._still_current(table)
        parsed_df = parse_actions(
            self.log_lines(Days(skipped=ingested_days), "line_no" in columns), columns
        )
        if not ingested_days:
            return parsed_df
        ingested_df = self.spark.read.parquet(table.path).withColumn(
            "day_id", expr("string(day_id)")
        )
        current_df = ingested_df.filter(col("day_id").isin(ingested_days))
        return select_columns(current_df, columns).unionByName(parsed_df)

    def _still_current(self, table: Folder) -> list[str]:
        """Return the ingested days whose source log is unchanged or no longer exists."""
        days = partition_values(table, "day_id")
        fingerprints = (
            get_day_fingerprints(self.spark, self.path("action_log")) if days else {}
        )

        def is_unchanged(day: str) -> bool:
            folder = table / f"day_id={day}"
            return (folder / SOURCE_METADATA_FILE).exists() and folder.read_note(
                SOURCE_METADATA_FILE
            ) == fingerprints[day]

        return [day for day in days if day not in fingerprints or is_unchanged(day)]

    def opted_out_users(self) -> DataFrame:
        """Return each ``uid`` that ever opted out of tracking, regardless of later actions."""
        opt_outs = self.actions("uid", "action_type").filter(
            col("action_type") == OPT_OUT
        )
        return opt_outs.filter("uid <> ''").select("uid").distinct()

    def rule_lines(self) -> DataFrame:
        return read_numbered_lines(self.spark, self.path("private_rules"))

    def dictionary_lines(self) -> DataFrame:
        return read_lines(self.spark, self.path("group_dict"))

    def tagger(self) -> Tagger:
        return Tagger(self.rule_lines(), self.dictionary_lines())

    def tag_lists(self) -> DataFrame:
        return self.spark.read.schema("uid string, tags string").parquet(
            self.path("tag_lists")
        )

    def whole_lines(self, numbered: bool = False) -> DataFrame:
        lines = read_lines(self.spark, self.path("whole_profiles"), numbered)
        return lines.withColumn("day_id", lit(None).cast("string"))

    def daily_lines(self, days: Days = ALL_DAYS, numbered: bool = False) -> DataFrame:
        return read_daily_lines(self.spark, self.path("daily_profiles"), days, numbered)

    def profile_lines(self, days: Days = ALL_DAYS, numbered: bool = False) -> DataFrame:
        """Union whole-profile lines with the daily lines for ``days``, labeled by ``origin``."""
        whole_df = self.whole_lines(numbered).withColumn("origin", lit("whole"))
        daily_df = self.daily_lines(days, numbered).withColumn("origin", lit("daily"))
        return rebalance_lines(whole_df.unionByName(daily_df))

    def profiles(self, days: Days = ALL_DAYS) -> DataFrame:
        """Parse the valid records in ``profile_lines`` into typed, unmerged profiles."""
        return profile_text.parse_valid_profiles(self.profile_lines(days))

    def user_profiles(self) -> DataFrame:
        """Return valid profiles, excluding the empty uid shared by users with no logged cookie."""
        return self.profiles().filter("uid <> ''")

    def holdings(self) -> DataFrame:
        """Return the total ``weight`` per ``uid`` and ``rule_id``."""
        entries = explode_entries(self.user_profiles())
        return entries.groupBy("uid", "rule_id").agg(F.sum("weight").alias("weight"))

    def held_ids(self) -> DataFrame:
        """Return ``uid`` and ``rule_id`` per profile entry; much cheaper than ``user_profiles``."""
        return profile_text.held_ids(self.profile_lines()).filter("uid <> ''")

    def id_sets(self) -> DataFrame:
        """Return ``uid`` and the sorted, distinct ``ids`` of each user with at least one id."""
        ids = sort_array(collect_set("rule_id")).alias("ids")
        return self.held_ids().groupBy("uid").agg(ids)

    def tags(self, dataset: str, days: Days = ALL_DAYS) -> DataFrame:
        return read_tag_table(self.spark, self.path(dataset), dataset, days)

    def serving_sites(self) -> DataFrame:
        return self._store_table("serving_sites")

    def store_dump(self) -> DataFrame:
        return self._store_table("store_dump")

    def _store_table(self, dataset: str) -> DataFrame:
        return self.spark.read.schema(STORE_SCHEMAS[dataset]).parquet(
            self.path(dataset)
        )
