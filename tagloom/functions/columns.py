"""Helpers to cache expensive column expressions and make Spark evaluate them once per row."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def cache_column(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a column builder per SparkContext. Its arguments must be hashable.

    Building each expression node takes several JVM calls. For large expressions, this overhead
    can be a significant share of the runtime of a small job or micro-batch.
    """

    @lru_cache
    def cached_build(context: SparkContext, *args: Hashable) -> Column:
        return build(*args)

    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters reuse it instead of recomputing it.

    Predicate pushdown moves a filter below a plain projection and inlines the expression, so a
    JSON document would be parsed again for every field the filter references.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]
