"""Build profiles that favour recent interests, using a rolling window or exponential decay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    lit,
    size,
    to_date,
)

from tagloom.operators import profile_text
from tagloom.operators.profiles import explode_entries, sum_entries
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import LAST_PROFILE_DAY, WHOLE_PROFILE_DAY, parse_day, shift_day
from tagloom.sources.days import Days
from tagloom.sources.lines import rebalance_lines


def profile_window(
    spark: SparkSession, data_dir: str, day: str = LAST_PROFILE_DAY, length: int = 7
) -> DataFrame:
    """Merge the daily profiles for the ``length`` days ending on ``day``, reading only those days.

    ``active_days`` is the number of days on which the id appears in the user's profile.
    """
    if length < 1:
        raise ValueError("a window is at least one day long")
    lines = Warehouse(spark, data_dir).daily_lines(
        Days(shift_day(day, 1 - length), day)
    )
    entries = explode_entries(profile_text.parse_valid_profiles(rebalance_lines(lines)))
    active_days = size(collect_set("day_id")).alias("active_days")
    merged = sum_entries(entries, ["uid"], active_days)
    return merged.select("uid", "rule_id", "weight", "active_days", "advs")


def profile_decay(
    spark: SparkSession,
    data_dir: str,
    day: str = LAST_PROFILE_DAY,
    whole_day: str = WHOLE_PROFILE_DAY,
    half_life_days: float = 7.0,
) -> DataFrame:
    """Score each user's ids as of ``day``, decaying weights by half every ``half_life_days``.

    Only positive weights are included, and whole profile entries are dated ``whole_day``.
    """
    entries = explode_entries(Warehouse(spark, data_dir).profiles(Days(last=day)))
    entry_date = coalesce(to_date("day_id"), lit(parse_day(whole_day)))
    entries_with_age = entries.withColumn(
        "age", datediff(lit(parse_day(day)), entry_date)
    )
    decayed_weight = col("weight") * F.pow(0.5, col("age") / half_life_days)
    return (
        entries_with_age.filter("weight > 0 AND age >= 0")
        .groupBy("uid", "rule_id")
        .agg(F.sum("weight").alias("weight"), F.sum(decayed_weight).alias("score"))
    )
