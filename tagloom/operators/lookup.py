"""Skew-resistant joins of a large DataFrame to a lookup table with few rows per key."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)
from pyspark.sql.types import BinaryType, BooleanType, DateType, NumericType, StringType

from tagloom.workspace import materialize, materialize_with_metrics

BROADCAST_SETTING = "spark.tagloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Number of hash buckets used to detect key skew. Only the largest buckets can be treated as hot.
_KEY_BUCKETS = 1 << 14
_MAX_HOT_BUCKETS = 1000
_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 8
# In memory, a short array element takes up to this many times its JSON size.
_NESTED_SIZE_FACTOR = 4


class Lookup:
    """A lookup table that is materialized and measured once, then reused across joins.

    Tables up to ``spark.tagloom.maxBroadcastBytes`` are broadcast, which avoids a shuffle. Larger
    tables use a shuffle join that salts hot keys in proportion to their row counts. ``figures``
    holds the table's metrics: ``rows``, ``bytes`` and any extra aggregates passed as keyword
    arguments.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        self.table, self.figures = materialize_with_metrics(
            table, rows=F.count("*"), bytes=_estimate_memory_bytes(table), **metrics
        )
        threshold = table.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.fits_broadcast = self.figures["bytes"] <= int(threshold)

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        *,
        on: Sequence[str] = (),
        stored: bool = False,
    ) -> DataFrame:
        """Return ``df.join(table, on or keys, how)`` for inner, left, left_semi or left_anti joins.

        The shuffle join reads ``df`` twice, so it materializes it first. Pass ``stored=True`` to
        skip this if ``df`` is read from files or a materialized table without a shuffle.
        """
        keys = list(on) or self.keys
        if _get_column_types(df, keys) != _get_column_types(self.table, keys):
            # Equal values of different types hash differently, so hot key salts would not match.
            raise TypeError(f"the keys {keys} must have the same types on both sides")
        if self.fits_broadcast:
            return df.join(broadcast(self.table), keys, how)
        return salted_join(df if stored else materialize(df), self.table, keys, how)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_column_types(df: DataFrame, columns: list[str]) -> list[str]:
    types = dict(df.dtypes)
    return [types[name] for name in columns]


def salted_join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join a materialized or file-backed ``df`` to a large lookup table, salting hot keys."""
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {_KEY_BUCKETS})"
    salt_counts = _compute_salt_counts(df, bucket_expr)
    if not salt_counts:
        return df.join(table, keys, how)
    map_args = ", ".join(
        f"{bucket}L, {num_salts}" for bucket, num_salts in salt_counts.items()
    )
    num_salts = expr(
        f"if({bucket_expr} IN ({', '.join(map(str, salt_counts))}), map({map_args})[{bucket_expr}], 1)"
    )
    # Stored rows have a stable order, so a retried task assigns the same salts.
    salt = pmod(F.hash(monotonically_increasing_id()), num_salts)
    salted_table = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).hint("merge")
    return (
        df.withColumn("_salt", salt)
        .join(salted_table, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _compute_salt_counts(df: DataFrame, bucket_expr: str) -> dict[int, int]:
    """Return the salt count for each hot bucket, targeting half an average partition per salt."""
    counts = Counter(dict(df.groupBy(expr(bucket_expr)).count().collect()))
    rows_per_salt = counts.total() / min(
        2 * get_shuffle_partitions(df), _KEY_BUCKETS // 2
    )
    largest = counts.most_common(_MAX_HOT_BUCKETS)
    return {
        bucket: math.ceil(count / rows_per_salt)
        for bucket, count in largest
        if count > rows_per_salt
    }


def _estimate_memory_bytes(table: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory hash table size from the actual values."""
    sizes = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, NumericType | BooleanType | DateType):
            sizes.append(
                f"{_NESTED_SIZE_FACTOR}L * coalesce(octet_length(to_json(`{field.name}`)), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(sizes)}), 0)")
