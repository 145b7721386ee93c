"""Aggregate points over many, possibly overlapping, intervals.

A direct join on the key compares every point with every interval of that key. This is cheapest for
a typical key, but it is quadratic for a key with many intervals and runs in a single task for a key
with very many points. Points of these skewed keys are instead pre-aggregated into a segment tree of
increasingly wide cells, and each interval reads only the few cells that exactly cover it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    shiftright,
)

from frostline.functions.columns import all_not_null
from frostline.functions.times import MINUTE, floor_to
from frostline.operators.measures import Measures, build_agg_exprs, to_merge_measures
from frostline.operators.skew import (
    estimate_key_skew,
    repartition_for_scan,
    estimate_scan_partitions,
)
from frostline.operators.timeline import Timeline
from frostline.sources.scratch import materialize

DIRECT_INTERVALS_SETTING = "spark.frostline.directJoinIntervals"
DEFAULT_DIRECT_INTERVALS = 256
# Sentinel end position for open-ended intervals, greater than any timestamp.
OPEN_END = 2**60

# Each cell has 2**8 children, and eight levels span the 64 bits of a position.
_BITS = 8
_LEVELS = 8
# Points are pre-aggregated at this level, where a cell spans 2**24 microseconds (about 17 seconds).
_BASE_LEVEL = 3


def aggregate_intervals(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    scan: Callable[[DataFrame, Timeline], DataFrame] | None = None,
) -> DataFrame:
    """Aggregate `measures` over the points in each interval, omitting intervals with no points.

    A point matches the intervals of its key where `first <= at <= last`; nulls never match.
    `intervals` must have distinct rows and be cheap to read more than once. The points are the rows
    of `df`, or the output of `scan(df, timeline)` if `scan` is given, as in `apply_per_timeline`.
    """
    keys = list(keys)
    skew_stats = estimate_key_skew(df, keys)

    def to_points(subset: DataFrame, slice_width: int | None = None) -> DataFrame:
        if scan is None:
            return subset
        if slice_width is None:
            partitioned = repartition_for_scan(subset, keys, skew_stats.ordinary_rows)
            return scan(partitioned, Timeline(tuple(keys)))
        num_tasks = estimate_scan_partitions(df.sparkSession, skew_stats.hot_rows)
        return scan(
            subset,
            Timeline(tuple(keys), slice_width=slice_width, slice_tasks=num_tasks),
        )

    intervals = intervals.filter(all_not_null(*keys)).filter("first <= last")
    limit = df.sparkSession.conf.get(
        DIRECT_INTERVALS_SETTING, str(DEFAULT_DIRECT_INTERVALS)
    )
    is_hot = lit(False) if skew_stats.hot is None else skew_stats.hot
    skewed_keys = (
        intervals.groupBy(*keys)
        .count()
        .filter(is_hot | (col("count") > int(limit)))
        .drop("count")
    )
    regular_points = to_points(df.filter(~is_hot))
    if skewed_keys.isEmpty():
        return _aggregate_by_join(regular_points, intervals, keys, measures)
    skewed_keys = materialize(skewed_keys, "busy-keys")
    direct = _aggregate_by_join(
        regular_points, intervals.join(skewed_keys, keys, "anti"), keys, measures
    )
    skewed_points = materialize(
        to_points(df.join(skewed_keys, keys, "semi"), MINUTE), "busy-points"
    )
    skewed_intervals = intervals.join(skewed_keys, keys, "semi")
    return direct.unionByName(
        _aggregate_by_tree(skewed_points, skewed_intervals, keys, measures)
    )


def _aggregate_by_join(
    points: DataFrame, intervals: DataFrame, keys: list[str], measures: Measures
) -> DataFrame:
    matched = points.join(intervals, keys).filter("at BETWEEN first AND last")
    return matched.groupBy(*intervals.columns).agg(*build_agg_exprs(measures))


def _aggregate_by_tree(
    points: DataFrame, intervals: DataFrame, keys: list[str], measures: Measures
) -> DataFrame:
    """Aggregate points per interval using a segment tree.

    Coarse cells are rolled up from base cells. Finer cells are only needed near interval endpoints.
    """

    def base_cell(position: str) -> Column:
        return floor_to(position, 2 ** (_BITS * _BASE_LEVEL))

    def pre_aggregate(df: DataFrame, position: Column, levels: range) -> DataFrame:
        partial_aggs = df.groupBy(*keys, position.alias("at")).agg(
            *build_agg_exprs(measures)
        )
        return partial_aggs.withColumn("_level", explode(lit(list(levels))))

    boundary_cells = explode(array(base_cell("first"), base_cell("last"))).alias(
        "_base"
    )
    boundary_points = points.withColumn("_base", base_cell("at")).join(
        intervals.select(*keys, boundary_cells), [*keys, "_base"], "semi"
    )
    cells = (
        pre_aggregate(points, base_cell("at"), range(_BASE_LEVEL, _LEVELS))
        .unionByName(pre_aggregate(boundary_points, col("at"), range(_BASE_LEVEL)))
        .groupBy(*keys, "_level", expr(f"at >> (_level * {_BITS})").alias("_cell"))
        .agg(*build_agg_exprs(to_merge_measures(measures)))
        .withColumn("_parent", shiftright("_cell", _BITS))
    )
    matched = (
        _tiles(intervals)
        .join(cells, [*keys, "_level", "_parent"])
        .filter("_cell BETWEEN _first_cell AND _last_cell")
    )
    return matched.groupBy(*intervals.columns).agg(
        *build_agg_exprs(to_merge_measures(measures))
    )


def _tiles(intervals: DataFrame) -> DataFrame:
    """Decompose each interval into ranges of fully covered cells with a partially covered parent.

    Only the parents at the two endpoints can be partially covered, so each level has at most two
    such ranges.
    """
    shift = f"(_level * {_BITS})"
    first_child = f"(_parent << {_BITS})"
    last_child = f"(((_parent + 1) << {_BITS}) - 1)"
    end_parents = array(
        shiftright("_first_cell", _BITS), shiftright("_last_cell", _BITS)
    )
    return (
        intervals.withColumn("_level", explode(lit(list(range(_LEVELS)))))
        .withColumns(
            {
                "_first_cell": expr(f"((first - 1) >> {shift}) + 1"),
                "_last_cell": expr(f"((last + 1) >> {shift}) - 1"),
            }
        )
        .filter("_first_cell <= _last_cell")
        .withColumn("_parent", explode(array_distinct(end_parents)))
        .filter(f"{first_child} < _first_cell OR {last_child} > _last_cell")
    )
