"""Aggregates that can be computed as partial results and merged later."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least


class Measure(NamedTuple):
    """A column aggregate that ignores nulls, with a function to merge two partial results."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


Measures = Mapping[str, Measure]


def total(column: str) -> Measure:
    """Return a measure for the sum of `column`."""
    return Measure(
        column, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def min_measure(column: str) -> Measure:
    """Return a measure for the minimum of `column`."""
    return Measure(column, F.min, least)


def max_measure(column: str) -> Measure:
    """Return a measure for the maximum of `column`."""
    return Measure(column, F.max, greatest)


def build_agg_exprs(measures: Measures) -> list[Column]:
    """Build one aliased aggregate expression per measure, for use in `agg`."""
    return [
        measure.aggregate(measure.column).alias(name)
        for name, measure in measures.items()
    ]


def to_merge_measures(measures: Measures) -> Measures:
    """Return measures that merge the partial results of `measures` under the same names."""
    return {name: measure._replace(column=name) for name, measure in measures.items()}
