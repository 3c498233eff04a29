"""Skew-resistant ranking within groups, where one group may contain most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tagloom.operators.lookup import Lookup
from tagloom.workspace import materialize

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    For small ``n``, Spark applies a window group limit in each task before the shuffle. Above the
    threshold for that optimization, all rows are ranked and then filtered.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
        ranked = df.withColumn("place", rank)
    else:
        ranked = rank_within_groups(df, group_cols, order_cols).drop("group_size")
    return ranked.filter(col("place") <= n).withColumn(
        "place", col("place").cast("int")
    )


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Order
) -> DataFrame:
    """Add ``place`` (the 1-based row number within the group) and ``group_size`` to each row.

    Rows are range-partitioned, so a large group is sorted by many tasks. The window runs over just
    one count per group and partition, to compute each partition's rank offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_rows"), F.max("_row").alias("_last_row")
    )
    group_window = Window.partitionBy(*group_cols)
    last_rank = F.sum("_rows").over(group_window.orderBy("_slice"))
    offsets = partition_stats.select(
        *group_cols,
        "_slice",
        (last_rank - col("_last_row")).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    with_offsets = Lookup(offsets, [*group_cols, "_slice"]).join(
        partitioned, stored=True
    )
    return with_offsets.select(
        *df.columns, expr("_row + _offset AS place"), "group_size"
    )
