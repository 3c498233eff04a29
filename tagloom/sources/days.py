"""Date ranges for pruning a dataset's day partitions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tagloom.folders import Folder
from tagloom.settings import parse_day, shift_day


@dataclass(frozen=True)
class Days:
    """An inclusive date range from ``first`` to ``last``, excluding the ``skipped`` days.

    A bound of None leaves that end of the range open.
    """

    first: str | None = None
    last: str | None = None
    skipped: Sequence[str] = ()

    def __post_init__(self):
        for day in (self.first, self.last):
            if day is not None:
                parse_day(day)

    @classmethod
    def only(cls, day: str) -> "Days":
        parse_day(day)
        return cls(day, day)

    @classmethod
    def after(cls, day: str, last: str | None = None) -> "Days":
        return cls(shift_day(day, 1), last)

    def __contains__(self, day: str) -> bool:
        return (self.first or day) <= day <= (
            self.last or day
        ) and day not in self.skipped

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``day_id`` is in the range, allowing predicate pushdown."""
        if self.first:
            df = df.filter(col("day_id") >= self.first)
        if self.last:
            df = df.filter(col("day_id") <= self.last)
        if self.skipped:
            df = df.filter(~col("day_id").isin(*self.skipped))
        return df


ALL_DAYS = Days()


def build_days_df(spark: SparkSession, days: Sequence[str]) -> DataFrame:
    """Build a DataFrame with the given days in a single ``day_id`` column."""
    days_array = lit(list(days)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(days_array).alias("day_id"))


def partition_values(table: Folder, column: str) -> list[str]:
    """Return the values of the table's ``<column>=<value>`` partitions in ascending order."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in table.children()
        if name.startswith(prefix)
    ]


def collect_distinct_days(df: DataFrame, column: str = "day_id") -> list:
    """Return a column's distinct days, sorted. Dates are low-cardinality, so collecting is safe."""
    return sorted((row[0] for row in df.select(column).distinct().collect()), key=str)
