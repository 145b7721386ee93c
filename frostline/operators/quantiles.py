"""Exact order statistics of groups too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from frostline.operators.measures import total
from frostline.operators.timeline import Timeline


def values_at_ranks(
    histogram: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Column],
    slice_width: int,
) -> DataFrame:
    """Add the values at the given 1-based ascending ranks to each row of `groups`.

    `histogram` has one row per non-null key and integer `value`, with its frequency in `copies`.
    The ranks are expressions on the columns of `groups`. Spark's `percentile` would collect all of
    a group's distinct values in one buffer; here a task sees at most `slice_width` of them.
    """
    timeline = Timeline(tuple(keys), ("value",), slice_width)
    ranked = timeline.running(
        histogram.select(*keys, "value", "copies"), {"_rank": total("copies")}
    )
    agg_exprs = [
        F.min(when(col("_rank") >= rank, col("value"))).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked.join(groups, list(keys)).groupBy(*groups.columns).agg(*agg_exprs)
