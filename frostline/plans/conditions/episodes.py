"""Sessionize container history into excursions, health status periods, reporting gaps and trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, upper

from frostline.functions import health, risk
from frostline.functions.times import HOUR, MINUTE, from_micros
from frostline.operators.timeline import Timeline, apply_per_timeline
from frostline.plans.conditions.points import (
    CONTAINER_KEYS,
    CONTAINER_LANE_KEYS,
    gap_since_previous,
    apply_per_temperature_series,
    run_bounds,
    select_timestamped_readings,
)
from frostline.sources.tables import RAW_TELEMETRY


def find_excursions(
    readings: DataFrame,
    limit_c: float = risk.HIGH_LIMITS.temperature_c,
    max_gap: int = HOUR,
) -> DataFrame:
    """Return the maximal runs of points above `limit_c` with no gap longer than `max_gap`."""

    def aggregate_excursions(points: DataFrame, timeline: Timeline) -> DataFrame:
        above_limit = timeline.neighbours(points, "temperature_c").filter(
            col("temperature_c") > limit_c
        )
        continues_run = (col("previous.temperature_c") > limit_c) & (
            gap_since_previous() <= max_gap
        )
        return timeline.runs(
            above_limit,
            continues_run,
            *run_bounds(),
            ((F.max("at") - F.min("at")) / MINUTE).alias("duration_minutes"),
            count("*").alias("points"),
            F.max("temperature_c").alias("peak_temp_c"),
        ).drop("run")

    return apply_per_temperature_series(readings, aggregate_excursions)


def find_stuck_runs(readings: DataFrame, min_points: int = 6) -> DataFrame:
    """Return the maximal runs of at least `min_points` points with an identical temperature."""

    def aggregate_constant_runs(points: DataFrame, timeline: Timeline) -> DataFrame:
        candidates = timeline.neighbours(points, "temperature_c")
        if min_points > 1:
            candidates = candidates.filter(
                "temperature_c IN (previous.temperature_c, following.temperature_c)"
            )
        return timeline.runs(
            candidates,
            expr("temperature_c = previous.temperature_c"),
            *run_bounds(),
            count("*").alias("points"),
            F.max("temperature_c").alias("temperature_c"),
        ).drop("run")

    return apply_per_temperature_series(readings, aggregate_constant_runs).filter(
        col("points") >= min_points
    )


def find_health_changes(readings: DataFrame) -> DataFrame:
    """Return one row per period of unchanged health, using the worst reading at each timestamp."""

    def aggregate_status_periods(df: DataFrame, timeline: Timeline) -> DataFrame:
        points = timeline.neighbours(
            timeline.points(df, F.max("level").alias("level")), "level"
        )
        previous_level = expr(
            "max(previous.level) FILTER (WHERE previous.level <> level)"
        )
        next_change_at = expr(
            "if(count(following.at) = count(*), max(following.at), NULL)"
        )
        return timeline.runs(
            points,
            expr("level = previous.level"),
            from_micros(F.min("at")).alias("changed_at"),
            health.health_label(F.max("level")).alias("container_health_status"),
            health.health_label(previous_level).alias("previous_status"),
            from_micros(next_change_at).alias("valid_to"),
            count("*").alias("instants"),
        ).drop("run")

    levels = select_timestamped_readings(
        readings, CONTAINER_KEYS, health.health_level().alias("level")
    )
    normalized = levels.withColumn("container_id", upper("container_id"))
    return apply_per_timeline(normalized, CONTAINER_KEYS, aggregate_status_periods)


def find_reporting_gaps(readings: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Return the gaps longer than `max_gap` between consecutive readings per container and lane."""

    def select_gaps(df: DataFrame, timeline: Timeline) -> DataFrame:
        points = timeline.points(df, F.max("temperature_c").alias("temperature_c"))
        return (
            timeline.neighbours(points, "temperature_c")
            .filter(gap_since_previous() > max_gap)
            .select(
                *CONTAINER_LANE_KEYS,
                from_micros("previous.at").alias("silent_from"),
                from_micros("at").alias("silent_to"),
                (gap_since_previous() / MINUTE).alias("silent_minutes"),
                col("previous.temperature_c").alias("temp_before_c"),
                col("temperature_c").alias("temp_after_c"),
            )
        )

    lane_readings = select_timestamped_readings(
        readings, CONTAINER_LANE_KEYS, "temperature_c"
    )
    return apply_per_timeline(lane_readings, CONTAINER_LANE_KEYS, select_gaps)


def find_trips(readings: DataFrame, max_gap: int = 12 * HOUR) -> DataFrame:
    """Return numbered trips per container, split on a lane change or a gap over `max_gap`."""

    def sessionize_trips(df: DataFrame, timeline: Timeline) -> DataFrame:
        points = timeline.points(
            df,
            count("*").alias("readings"),
            count_if("high").alias("high_readings"),
            F.max("temperature_c").alias("max_temp_c"),
        )
        is_same_lane = expr(
            "origin = previous.origin AND destination = previous.destination"
        )
        return timeline.runs(
            timeline.neighbours(points),
            is_same_lane & (gap_since_previous() <= max_gap),
            *run_bounds(),
            F.sum("readings").alias("readings"),
            F.sum("high_readings").alias("high_readings"),
            F.max("max_temp_c").alias("max_temp_c"),
            constant=("origin", "destination"),
        ).withColumnRenamed("run", "trip_number")

    lane_readings = select_timestamped_readings(
        readings,
        CONTAINER_LANE_KEYS,
        "temperature_c",
        risk.exceeds_high_limits().alias("high"),
    )
    return apply_per_timeline(
        lane_readings,
        CONTAINER_KEYS,
        sessionize_trips,
        order=("at", "origin", "destination"),
    )


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each period a container stayed above 12 degrees Celsius, with its duration and peak."""
    return find_excursions(RAW_TELEMETRY.read(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck temperature sensors, which can make a failing container look safe."""
    return find_stuck_runs(RAW_TELEMETRY.read(spark, data_dir))


def health_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each container's health status changes, with the previous status and validity period."""
    return find_health_changes(RAW_TELEMETRY.read(spark, data_dir))


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than one hour per container and lane."""
    return find_reporting_gaps(RAW_TELEMETRY.read(spark, data_dir))


def container_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and summarize each container's trips, since the raw table has no trip key."""
    return find_trips(RAW_TELEMETRY.read(spark, data_dir))
