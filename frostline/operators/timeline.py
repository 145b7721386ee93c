"""Ordered window operations per key: lag/lead, running aggregates, runs and trailing windows.

A window partitioned by container would send the shared factory id, and with it a large part of
the table, to a single task. To handle this skew, `apply_per_timeline` uses two paths. Non-hot keys
are shuffled once and scanned whole. Hot keys are split into one-minute slices that are scanned in
parallel, and one summary row per slice carries state across slice boundaries.
The number of tasks scales with the row count, so per-task memory does not grow with the table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from frostline.functions.times import MINUTE, floor_to
from frostline.operators.measures import (
    Measures,
    build_agg_exprs,
    to_merge_measures,
    total,
)
from frostline.operators.skew import (
    hot_keys,
    estimate_key_skew,
    repartition_for_scan,
    estimate_scan_partitions,
)
from frostline.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Timeline:
    """Window operations over rows partitioned by `keys` and sorted by `order`.

    The first order column is an integer position. Key and order columns must not be null.
    `slice_width` limits each window partition to that range of positions without changing the
    results. The slices are distributed over `slice_tasks` tasks; by default Spark picks the number.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = ("at",)
    slice_width: int | None = None
    slice_tasks: int | None = None

    def points(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate to one row per combination of key and order columns."""
        return self._for_scanning(df.groupBy(*self.keys, *self.order).agg(*agg_exprs))

    def distinct(self, df: DataFrame) -> DataFrame:
        """Drop duplicate rows."""
        return self._for_scanning(df.distinct())

    def neighbours(self, points: DataFrame, *columns: str) -> DataFrame:
        """Add `previous` (lag) and `following` (lead) structs of the order columns and `columns`.

        `previous` is null on each key's first row, and `following` on its last.
        """
        point = struct(*self.order, *columns)
        window = self._window()
        previous = lag(point).over(window)
        following = lead(point).over(window)
        if self.slice_width is None:
            return points.withColumns({"previous": previous, "following": following})

        sliced = self._sliced(points)
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_df = sliced.groupBy(*self.keys, _SLICE).agg(
            lag(F.max(point)).over(slice_window).alias("_carried_previous"),
            lead(F.min(point)).over(slice_window).alias("_carried_following"),
        )
        local_df = self._spread(points).withColumns(
            {"previous": previous, "following": following}
        )
        return self._with_carry(
            local_df, carry_df, {"previous": coalesce, "following": coalesce}
        )

    def running(
        self,
        df: DataFrame,
        measures: Measures,
        *,
        strict: bool = False,
        reverse: bool = False,
    ) -> DataFrame:
        """Add a running aggregate for each measure, including the current row and its ties.

        `strict` excludes all rows at the current position; `reverse` scans in descending order.
        """
        frame = self._window(reverse).rangeBetween(
            Window.unboundedPreceding, -1 if strict else 0
        )
        running_exprs = {
            name: m.aggregate(m.column).over(frame) for name, m in measures.items()
        }
        if self.slice_width is None:
            return df.withColumns(running_exprs)

        sliced = self._sliced(df)
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(desc(_SLICE) if reverse else _SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = sliced.groupBy(*self.keys, _SLICE).agg(
            *[
                m.aggregate(m.aggregate(m.column))
                .over(preceding_slices)
                .alias(f"_carried_{name}")
                for name, m in measures.items()
            ]
        )
        combiners = {name: measure.combine for name, measure in measures.items()}
        return self._with_carry(
            self._spread(df).withColumns(running_exprs), carry_df, combiners
        )

    def runs(
        self,
        points: DataFrame,
        continues_run: Column,
        *agg_exprs: Column,
        constant: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate runs of consecutive points (gaps and islands), numbered from 1 per key in `run`.

        A point extends the current run if `continues_run` is true, and otherwise starts a new one.
        `constant` names columns that never change within a run and are passed through.
        """
        flagged = points.withColumn("_starts", when(continues_run, 0).otherwise(1))
        numbered = self.running(flagged, {"run": total("_starts")})
        return numbered.groupBy(*self.keys, "run", *constant).agg(*agg_exprs)

    def trailing(self, df: DataFrame, measures: Measures, width: int) -> DataFrame:
        """Add each measure aggregated over the trailing window (position - width, position].

        A sliding frame would reprocess a row for every frame that contains it. Instead, positions
        are bucketed into blocks of `width`, so a frame is a prefix of its own block plus a suffix
        of the previous block, both running aggregates. Each row is copied into the next block to
        supply that suffix.
        """
        df = df.drop(_SLICE)
        position_col = self.order[0]
        input_cols = list(
            dict.fromkeys(measure.column for measure in measures.values())
        )
        is_copy = col("_echo")
        has_value = coalesce(*[when(isnotnull(name), True) for name in input_cols])
        shifted_position = col(position_col) + when(is_copy, width).otherwise(0)
        exploded = (
            df.withColumn("_echo", explode(lit([False, True])))
            .filter(~is_copy | has_value)
            .withColumns(
                {
                    position_col: shifted_position,
                    "_block": floor_to(shifted_position, width),
                    **{
                        f"_own_{name}": when(~is_copy, col(name)) for name in input_cols
                    },
                    **{
                        f"_echoed_{name}": when(is_copy, col(name))
                        for name in input_cols
                    },
                }
            )
        )
        block_timeline = replace(
            self, keys=(*self.keys, "_block"), order=(position_col,)
        )
        prefix_measures = {
            f"_start_{n}": m._replace(column=f"_own_{m.column}")
            for n, m in measures.items()
        }
        suffix_measures = {
            f"_end_{n}": m._replace(column=f"_echoed_{m.column}")
            for n, m in measures.items()
        }
        with_suffixes = block_timeline.running(
            exploded, suffix_measures, strict=True, reverse=True
        ).filter(~is_copy)
        return block_timeline.running(with_suffixes, prefix_measures).select(
            *[name for name in df.columns if name not in measures],
            *[
                measure.combine(col(f"_start_{name}"), col(f"_end_{name}")).alias(name)
                for name, measure in measures.items()
            ],
        )

    def despite_crowds(
        self,
        scan_fn: Callable[..., DataFrame],
        df: DataFrame,
        measures: Measures,
        **options,
    ) -> DataFrame:
        """Apply `running` or `trailing`, handling skew from many rows sharing one position.

        Slicing cannot split a hot position, such as one created by a bulk load. Its rows are
        pre-aggregated to one row for the scan, and the result per hot position is joined back.
        """
        df = df.drop(_SLICE)
        position_keys = [*self.keys, *self.order]
        is_hot = hot_keys(df, position_keys) if self.slice_width else None
        if is_hot is None:
            return scan_fn(df, measures, **options)
        hot_aggregates = self.points(df.filter(is_hot), *build_agg_exprs(measures))
        non_hot_rows = df.filter(~is_hot).withColumns(
            {n: col(m.column) for n, m in measures.items()}
        )
        scan_input = non_hot_rows.unionByName(hot_aggregates, allowMissingColumns=True)
        scanned = self._for_scanning(
            scan_fn(scan_input, to_merge_measures(measures), **options).drop(_SLICE)
        )
        hot_results = materialize(
            scanned.filter(is_hot).select(*position_keys, *measures), "crowds"
        )
        return scanned.filter(~is_hot).unionByName(
            df.filter(is_hot).join(hot_results, position_keys)
        )

    def _for_scanning(self, df: DataFrame) -> DataFrame:
        """Materialize expensive input when slicing, since sliced scans read it more than once."""
        return df if self.slice_width is None else materialize(df, "hot-rows")

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice column if missing. It is retained so consecutive scans share one shuffle."""
        if _SLICE in df.columns:
            return df
        return df.withColumn(_SLICE, floor_to(self.order[0], self.slice_width))

    def _spread(self, df: DataFrame) -> DataFrame:
        """Slice and repartition into `slice_tasks` partitions (if set), unless an earlier scan did."""
        if self.slice_tasks is None or _SLICE in df.columns:
            return self._sliced(df)
        return self._sliced(df).repartition(self.slice_tasks, *self.keys, _SLICE)

    def _window(self, reverse: bool = False) -> WindowSpec:
        partition_cols = self.keys if self.slice_width is None else (*self.keys, _SLICE)
        order_cols = [desc(name) for name in self.order] if reverse else self.order
        return Window.partitionBy(*partition_cols).orderBy(*order_cols)

    def _with_carry(
        self, local_df: DataFrame, carry_df: DataFrame, combiners: dict
    ) -> DataFrame:
        carry_cols = {name: f"_carried_{name}" for name in combiners}
        combined_exprs = {
            name: combine(col(name), col(carry_cols[name]))
            for name, combine in combiners.items()
        }
        joined = local_df.join(carry_df, [*self.keys, _SLICE], "left")
        return joined.withColumns(combined_exprs).drop(*carry_cols.values())


def apply_per_timeline(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
    order: Sequence[str] = ("at",),
    slice_width: int = MINUTE,
) -> DataFrame:
    """Apply `transform(df, timeline)` to non-hot and hot keys separately and union the results."""
    timeline = Timeline(tuple(keys), tuple(order))
    skew = estimate_key_skew(df, keys)
    if skew.hot is None:
        return transform(repartition_for_scan(df, keys, skew.ordinary_rows), timeline)
    non_hot_rows = repartition_for_scan(df.filter(~skew.hot), keys, skew.ordinary_rows)
    non_hot_results = transform(non_hot_rows, timeline)
    num_hot_partitions = estimate_scan_partitions(df.sparkSession, skew.hot_rows)
    sliced_timeline = replace(
        timeline, slice_width=slice_width, slice_tasks=num_hot_partitions
    )
    hot_results = transform(df.filter(skew.hot), sliced_timeline)
    return non_hot_results.unionByName(hot_results.drop(_SLICE))
