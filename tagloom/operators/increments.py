"""Match daily profile lines to the whole profile by uid, without parsing them.

The whole profile is reduced to one row per uid before any join, so its lines are never shuffled
and a uid that is skewed on both sides cannot cause a join explosion in one task. Daily lines are
expected to come directly from a file scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    monotonically_increasing_id,
    sequence,
    to_date,
    when,
)

from tagloom.operators.lookup import Lookup
from tagloom.operators.profile_text import extract_line_uid

_COPIES_PER_ROW = 1024


def with_uid(lines: DataFrame) -> DataFrame:
    """Drop empty lines and add a ``uid`` column."""
    return lines.filter("line <> ''").withColumn("uid", extract_line_uid())


def build_known_user_lookup(whole_lines: DataFrame) -> Lookup:
    """Build a lookup of the whole profile's distinct uids for ``filter_known_user_lines``."""
    return Lookup(with_uid(whole_lines).select("uid").distinct(), ["uid"])


def filter_known_user_lines(daily_lines: DataFrame, known_users: Lookup) -> DataFrame:
    """Return the daily lines whose uid is in ``known_users``, without duplicating rows."""
    matched = known_users.join(with_uid(daily_lines), "left_semi", stored=True)
    return matched.select("line_no", "day_id", "uid", "line")


def repeat_lines_per_match(daily_lines: DataFrame, whole_lines: DataFrame) -> DataFrame:
    """Emit each daily line once per whole profile line with its uid, numbered by ``copy_no``."""
    uid_counts = with_uid(whole_lines).groupBy("uid").agg(count("*").alias("copies"))
    match_counts = Lookup(
        uid_counts, ["uid"], has_many=bool_or(col("copies") > _COPIES_PER_ROW)
    )
    # Any id that distinguishes duplicate lines is enough to spread them across partitions.
    daily_lines = daily_lines.withColumn(
        "line_no", coalesce("line_no", monotonically_increasing_id())
    )
    batches = match_counts.join(with_uid(daily_lines), stored=True).withColumn(
        "first_copy", expr(f"explode(sequence(1L, copies, {_COPIES_PER_ROW}L))")
    )
    if match_counts.figures["has_many"]:
        batches = batches.repartition("line_no", "first_copy")
    last_copy = least("copies", col("first_copy") + (_COPIES_PER_ROW - 1))
    copy_no = explode(sequence("first_copy", last_copy)).alias("copy_no")
    return batches.select("line_no", "day_id", "uid", "line", copy_no)


def with_status(daily_lines: DataFrame, whole_lines: DataFrame) -> DataFrame:
    """Add the user's ``status`` to daily lines: known, returning (seen on an earlier day) or new."""
    daily_lines = with_uid(daily_lines)
    occurrences = daily_lines.selectExpr("uid", "day_id", "false AS known").unionByName(
        with_uid(whole_lines).selectExpr("uid", "NULL AS day_id", "true AS known")
    )
    users = occurrences.groupBy("uid").agg(
        bool_or("known").alias("known"), F.min(to_date("day_id")).alias("first_day")
    )
    status = (
        when(col("known"), "known")
        .when(col("first_day") < to_date("day_id"), "returning")
        .otherwise("new")
    )
    enriched = Lookup(users, ["uid"]).join(daily_lines, stored=True)
    return enriched.select("line_no", "day_id", "uid", status.alias("status"), "line")
