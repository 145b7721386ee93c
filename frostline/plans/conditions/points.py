"""Helpers for building time series from readings, where `at` is the event time in microseconds."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from frostline.functions.columns import all_not_null
from frostline.functions.times import from_micros, to_micros
from frostline.operators.timeline import Timeline, apply_per_timeline

CONTAINER_KEYS = ("container_id",)
CONTAINER_LANE_KEYS = ("container_id", "origin", "destination")


def select_timestamped_readings(
    readings: DataFrame, required_cols: Sequence[str], *value_cols: Column | str
) -> DataFrame:
    """Select `required_cols`, `at` and `value_cols` from the readings.

    Rows with a null event timestamp or a null in any required column are dropped.
    """
    valid_readings = readings.filter(all_not_null(*required_cols, "event_timestamp"))
    return valid_readings.select(
        *required_cols, to_micros("event_timestamp").alias("at"), *value_cols
    )


def apply_per_temperature_series(
    readings: DataFrame,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    keys: Sequence[str] = CONTAINER_KEYS,
) -> DataFrame:
    """Apply `transform` to each key's time series, using the maximum temperature per timestamp."""

    def transform_points(df: DataFrame, timeline: Timeline) -> DataFrame:
        return transform(
            timeline.points(df, F.max("temperature_c").alias("temperature_c")), timeline
        )

    return apply_per_timeline(
        select_timestamped_readings(readings, [*keys, "temperature_c"]),
        keys,
        transform_points,
    )


def gap_since_previous() -> Column:
    """Return the microseconds since the previous point, or null for the first point."""
    return expr("at - previous.at")


def run_bounds() -> list[Column]:
    """Return aggregate expressions for a run's start and end timestamps."""
    started_at = from_micros(F.min("at"))
    ended_at = from_micros(F.max("at"))
    return [started_at.alias("started_at"), ended_at.alias("ended_at")]
