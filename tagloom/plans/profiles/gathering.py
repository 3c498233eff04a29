"""Partition profile lines by user in a single shuffle, before parsing.

A profile's text is much smaller than its typed entries. Once the lines are partitioned by uid,
Spark can group, rank and bucket the parsed rows without another shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    explode,
    octet_length,
    xxhash64,
    zeroifnull,
)

from tagloom.operators.profile_text import uid_expr
from tagloom.sources.lines import rebalance_lines

Step = Callable[[DataFrame], DataFrame]

# A user is a hot key if their text exceeds this fraction of the average partition size.
_HOT_KEY_THRESHOLD = 1 / 8
# A top-k sketch counts text in fixed-size units. It must track more keys than can be hot.
_SIZE_UNIT_BYTES = 256
_TRACKED_PER_TASK = 64
_MAX_TRACKED_KEYS = 10_000


def partition_by_user(
    df: DataFrame,
    uid: Column,
    text_col: str,
    num_partitions: int,
    usual: Step,
    hot: Step,
) -> DataFrame:
    """Repartition ``df`` by ``uid`` into ``num_partitions`` and apply the ``usual`` transform.

    Users with enough text to skew a partition go through ``hot`` instead, which must pre-aggregate
    their rows; only its result is shuffled by uid. Both transforms must return a ``uid`` column.
    ``df`` should be materialized: it is scanned to detect hot keys, and again if there are any.
    """
    uid_hash = xxhash64(uid)
    hot_keys = _detect_hot_users(df, uid_hash, text_col, num_partitions)
    if not hot_keys:
        return usual(df.repartition(num_partitions, uid))
    is_hot = uid_hash.isin(hot_keys)
    pre_aggregated = hot(df.filter(is_hot)).repartition(num_partitions, "uid")
    return usual(df.filter(~is_hot).repartition(num_partitions, uid)).unionByName(
        pre_aggregated
    )


def partition_lines_by_user(
    lines: DataFrame, num_partitions: int, parse: Step, combine: Step
) -> DataFrame:
    """Partition lines by uid and ``parse`` them, pre-aggregating hot keys with ``combine``."""
    return partition_by_user(
        lines,
        uid_expr(),
        "line",
        num_partitions,
        parse,
        lambda hot: combine(parse(rebalance_lines(hot))),
    )


def _detect_hot_users(
    df: DataFrame, uid_hash: Column, text_col: str, num_partitions: int
) -> list[int]:
    """Return the uid hashes of hot keys. An estimate is enough, as it only affects row routing."""
    num_units = (zeroifnull(octet_length(text_col)) / _SIZE_UNIT_BYTES).cast("int") + 1
    size_units = df.select(explode(array_repeat(uid_hash, num_units)).alias("owner"))
    num_tracked = min(num_partitions * _TRACKED_PER_TASK, _MAX_TRACKED_KEYS)
    top_keys, total_units = size_units.selectExpr(
        f"approx_top_k(owner, {num_tracked}, {num_tracked})", "count(*)"
    ).first()
    return [
        key
        for key, count in top_keys
        if count > _HOT_KEY_THRESHOLD * total_units / num_partitions
    ]
