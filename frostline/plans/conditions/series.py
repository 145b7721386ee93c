"""Temperature time series: smoothing, resampling and comparison around vibration shocks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    try_divide,
    when,
)

from frostline.functions.times import HOUR, MINUTE, floor_to, from_micros
from frostline.operators.intervals import aggregate_intervals
from frostline.operators.measures import max_measure, total
from frostline.operators.timeline import Timeline
from frostline.plans.conditions.points import (
    CONTAINER_KEYS,
    gap_since_previous,
    apply_per_temperature_series,
    select_timestamped_readings,
)
from frostline.sources.scratch import materialize
from frostline.sources.tables import RAW_TELEMETRY


def smooth_temperature(readings: DataFrame, window_duration: int = HOUR) -> DataFrame:
    """Return each point with its rolling count, mean temperature and maximum temperature.

    The trailing window spans `window_duration` and excludes its lower bound.
    """
    measures = {
        "points": total("one"),
        "temp_sum": total("temperature_c"),
        "max_temp_c": max_measure("temperature_c"),
    }

    def compute_rolling_stats(points: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.trailing(
            points.withColumn("one", lit(1)), measures, window_duration
        ).select(
            "container_id",
            from_micros("at").alias("event_timestamp"),
            "temperature_c",
            "points",
            expr("temp_sum / points").alias("avg_temp_c"),
            "max_temp_c",
        )

    return apply_per_temperature_series(readings, compute_rolling_stats)


def resample_temperature(
    readings: DataFrame, step: int = 15 * MINUTE, max_gap: int = HOUR
) -> DataFrame:
    """Resample temperatures to multiples of `step`, linearly interpolating gaps up to `max_gap`."""

    def interpolate_to_grid(points: DataFrame, timeline: Timeline) -> DataFrame:
        # Each point generates the grid timestamps in the interval (previous.at, at].
        at, grid = col("at"), col("grid")
        lower_bound = when(
            gap_since_previous() <= max_gap, col("previous.at")
        ).otherwise(at - 1)
        grid_start = floor_to(lower_bound, step) + step
        grid_end = floor_to(at, step)
        interpolated = expr(
            "previous.temperature_c + (temperature_c - previous.temperature_c)"
            " * ((grid - previous.at) / (at - previous.at))"
        )
        temperature = when(grid == at, col("temperature_c")).otherwise(interpolated)
        grid_times = when(
            grid_start <= grid_end,
            sequence(grid_start, grid_end, lit(step).cast("long")),
        )
        return (
            timeline.neighbours(points, "temperature_c")
            .withColumn("grid", explode(grid_times))
            .select(
                "container_id",
                from_micros(grid).alias("grid_time"),
                temperature.alias("temperature_c"),
                (grid != at).alias("interpolated"),
            )
        )

    return apply_per_temperature_series(readings, interpolate_to_grid)


def compare_temperature_around_shocks(
    readings: DataFrame, min_shock_g: float = 5, window_duration: int = 2 * HOUR
) -> DataFrame:
    """Compare mean temperatures before and after each timestamp with vibration above `min_shock_g`.

    Readings at the shock timestamp belong to the "before" window.
    """
    shocks = (
        select_timestamped_readings(
            readings.filter(col("vibration_g") > min_shock_g),
            CONTAINER_KEYS,
            "vibration_g",
        )
        .groupBy("container_id", col("at").alias("shock"))
        .agg(F.max("vibration_g").alias("vibration_g"))
    )
    shock_windows = shocks.selectExpr(
        "*",
        f"stack(2, 'before', shock - {window_duration}, shock, 'after', shock + 1, shock + {window_duration})"
        " AS (side, first, last)",
    )
    # Keep readings with a null temperature so every shock matches at least its own reading.
    has_temperature = isnotnull("temperature_c").cast("int").alias("measured")
    window_totals = aggregate_intervals(
        select_timestamped_readings(
            readings, CONTAINER_KEYS, "temperature_c", has_temperature
        ),
        materialize(shock_windows, "shocks"),
        CONTAINER_KEYS,
        {"readings": total("measured"), "temp_sum": total("temperature_c")},
    )

    def sum_for_side(side: str, column: str) -> Column:
        return F.sum(when(col("side") == side, col(column)).otherwise(0))

    sides = ("before", "after")
    group_keys = ("container_id", from_micros("shock").alias("shock_at"), "vibration_g")
    return window_totals.groupBy(*group_keys).agg(
        *[sum_for_side(side, "readings").alias(f"readings_{side}") for side in sides],
        *[
            try_divide(
                sum_for_side(side, "temp_sum"), sum_for_side(side, "readings")
            ).alias(f"avg_temp_{side}_c")
            for side in sides
        ],
    )


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth temperatures over the trailing hour so a noisy reading is not mistaken for a fault."""
    return smooth_temperature(RAW_TELEMETRY.read(spark, data_dir))


def resampled_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to a 15-minute grid to align loggers with different sampling rates."""
    return resample_temperature(RAW_TELEMETRY.read(spark, data_dir))


def vibration_shock_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temperatures before and after each vibration shock to find damaged cooling units."""
    return compare_temperature_around_shocks(RAW_TELEMETRY.read(spark, data_dir))
