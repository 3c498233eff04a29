"""Per-key time series operators, with times in epoch seconds.

None of these operators sorts a key's raw rows. Inputs are pre-aggregated to one row per second or
time slot, so window partition size is bounded by the time range, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    last,
    sequence,
    struct,
    when,
)

from tagloom.functions.numbers import integer_divide

SESSION_GAP_SECONDS = 1800

_MIN_TIME_BUCKET_SECONDS = 6 * 3600


def session_slot(gap_seconds: int) -> Column:
    """Return the ``slot`` of ``event_time``. Actions in the same slot always share a session."""
    return integer_divide("event_time", gap_seconds + 1).alias("slot")


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Sessionize ``start_time`` to ``end_time`` intervals by adding a ``session_start`` column.

    Intervals belong to the same session if they overlap or are at most ``gap_seconds`` apart.
    """
    window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("start_time") - prev_max_end <= gap_seconds
    new_start = when(is_same_session, None).otherwise(col("start_time"))
    with_starts = intervals.withColumn("session_start", new_start)
    return with_starts.withColumn("session_start", F.max("session_start").over(window))


def with_nearest(
    events: DataFrame, keys: Sequence[str], value: Column, max_offset: int
) -> DataFrame:
    """Perform an as-of self-join on ``events``, which has one row per key and ``event_time``.

    Adds a ``nearest`` struct with the ``time`` and ``value`` of the closest row with a non-null
    value, including the current row. Searches up to ``max_offset`` seconds forward, or backward if
    ``max_offset`` is negative.
    """
    timed_value = struct(col("event_time").alias("time"), value.alias("value"))
    candidate = when(isnotnull(value), timed_value)
    bucketed, window = _bucket_by_time(
        events.withColumn("nearest", candidate), keys, max_offset
    )
    nearest = last("nearest", ignorenulls=True).over(window)
    in_range = F.abs(col("nearest.time") - col("event_time")) <= abs(max_offset)
    return (
        bucketed.filter("NOT _is_copy OR nearest IS NOT NULL")
        .withColumn("nearest", nearest)
        .filter("NOT _is_copy")
        .select(*events.columns, when(in_range, col("nearest")).alias("nearest"))
    )


def with_trailing_sum(
    events: DataFrame, keys: Sequence[str], value: str, seconds: int
) -> DataFrame:
    """Add ``trailing_sum``, the rolling sum of ``value`` over ``seconds`` ending at each row."""
    bucketed, window = _bucket_by_time(events, keys, 1 - seconds)
    trailing_window = window.rangeBetween(1 - seconds, 0)
    summed = bucketed.withColumn("trailing_sum", F.sum(value).over(trailing_window))
    return summed.filter("NOT _is_copy").select(*events.columns, "trailing_sum")


def _bucket_by_time(
    events: DataFrame, keys: Sequence[str], max_offset: int
) -> tuple[DataFrame, WindowSpec]:
    """Assign rows to time buckets and return them with a window partitioned by key and bucket.

    The window is ordered by time, descending if ``max_offset`` is positive. Rows near a boundary
    are replicated into the adjacent bucket whose lookahead or lookback range includes them.
    """
    bucket_size = max(abs(max_offset), _MIN_TIME_BUCKET_SECONDS)
    sort_key = col("event_time") * (-1 if max_offset > 0 else 1)
    bucket, last_bucket = (
        floor((sort_key + shift) / bucket_size) for shift in (0, abs(max_offset))
    )
    bucketed = events.withColumn(
        "_stretch", explode(sequence(bucket, last_bucket))
    ).withColumns({"_clock": sort_key, "_is_copy": col("_stretch") != bucket})
    return bucketed, Window.partitionBy(*keys, "_stretch").orderBy("_clock")
