"""Small helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, expr, transform, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def cache_expression(build: Callable) -> Callable:
    """Memoize an expression builder to avoid rebuilding its result for every micro-batch.

    Expressions are backed by JVM objects, so the cache is keyed by the active Spark context.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext._active_spark_context, *args)

    return wrapper


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Iterable[str]
) -> Column:
    """Build an equi-join condition on `join_keys` that treats nulls as equal."""
    return all_of(left[key].eqNullSafe(right[key]) for key in join_keys)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from ordered (condition, value) pairs, falling back to `default`."""
    (condition, value), *remaining_cases = cases
    result = when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(default)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names of all true conditions as a comma-separated string, in input order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
