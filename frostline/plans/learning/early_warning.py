"""Predict whether a container within the temperature limit will breach it in the next two hours.

The model is a small lookup table of historical breach rates by temperature and warming rate. It is
fitted with a single aggregation regardless of history size, and dispatchers can interpret it.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from frostline.functions import risk
from frostline.functions.times import HOUR, from_micros, timestamp_literal
from frostline.operators.measures import min_measure, total
from frostline.operators.timeline import Timeline
from frostline.plans.conditions.points import (
    CONTAINER_LANE_KEYS,
    apply_per_temperature_series,
)
from frostline.plans.learning.training import DEFAULT_TRAIN_BEFORE
from frostline.plans.shipments.exposure import valid_temperature
from frostline.sources.tables import RAW_TELEMETRY, create_literal_df
from frostline.sources.warehouse import Warehouse

LIMIT_C = risk.HIGH_LIMITS.temperature_c
HORIZON = LOOKBACK = 2 * HOUR

# Feature grid: 1-degree temperature bins and 0.5-degree bins of the rise above the rolling mean.
# The outermost bins are open-ended.
TEMPERATURE_BINS = range(0, LIMIT_C)
WARMING_BINS = range(-2, 7)
CELL_KEYS = ["degree", "warming"]
# Pseudo-count used to smooth each cell toward the estimate for its temperature bin.
_PRIOR_POINTS = 10


def _clamp_to_bin(value: Column, bins: range) -> Column:
    return least(greatest(floor(value), lit(bins[0])), lit(bins[-1])).cast("int")


def _with_grid_cell(points: DataFrame, lane: Timeline) -> DataFrame:
    """Assign each point to a grid cell, using only a trailing window to avoid data leakage."""
    valid_temp = valid_temperature()
    prepared = points.withColumns(
        {"value": valid_temp, "one": valid_temp.isNotNull().cast("int")}
    )
    windowed = lane.trailing(
        prepared, {"sum": total("value"), "count": total("one")}, LOOKBACK
    )
    # Add an epsilon so floating-point error cannot push a constant temperature into the lower bin.
    above_mean = zeroifnull(col("value") - try_divide("sum", "count")) + 1e-9
    return windowed.select(
        *points.columns,
        _clamp_to_bin(col("temperature_c"), TEMPERATURE_BINS).alias("degree"),
        _clamp_to_bin(above_mean * 2, WARMING_BINS).alias("warming"),
    )


def _label_points(points: DataFrame, lane: Timeline) -> DataFrame:
    """Label each point with whether a breach follows within the prediction horizon.

    Points already above the limit, or with no later point within the horizon, are excluded.
    """
    is_breach = col("temperature_c") > LIMIT_C
    binned = _with_grid_cell(points, lane).withColumn(
        "warm_at", when(is_breach, col("at"))
    )
    lookahead_measures = {
        "next_point": min_measure("at"),
        "next_breach": min_measure("warm_at"),
    }
    horizon_end = col("at") + HORIZON
    return (
        lane.running(binned, lookahead_measures, strict=True, reverse=True)
        .filter(~is_breach & (col("next_point") <= horizon_end))
        .select(*CELL_KEYS, (col("next_breach") <= horizon_end).alias("breached"))
    )


def train_breach_model(readings: DataFrame) -> DataFrame:
    """Estimate `breach_probability` per cell, smoothed toward its temperature bin's estimate."""
    labeled = apply_per_temperature_series(readings, _label_points, CONTAINER_LANE_KEYS)
    rollup_rows = (
        labeled.rollup(*CELL_KEYS).agg(count("*"), count_if("breached")).collect()
    )
    counts = {
        (temp_bin, warming_bin): (n, breaches)
        for temp_bin, warming_bin, n, breaches in rollup_rows
    }

    def estimate_rate(
        temp_bin: int | None, warming_bin: int | None, prior: float
    ) -> float:
        n, breaches = counts.get((temp_bin, warming_bin), (0, 0))
        return (breaches + _PRIOR_POINTS * prior) / (n + _PRIOR_POINTS)

    base_rate = estimate_rate(None, None, 0.5)
    cells = [
        (
            temp_bin,
            warming_bin,
            estimate_rate(
                temp_bin, warming_bin, estimate_rate(temp_bin, None, base_rate)
            ),
        )
        for temp_bin in TEMPERATURE_BINS
        for warming_bin in WARMING_BINS
    ]
    schema = "degree int, warming int, breach_probability double"
    return create_literal_df(readings.sparkSession, cells, schema).coalesce(1)


def score_points(model: DataFrame, readings: DataFrame, since: datetime) -> DataFrame:
    """Predict `breach_probability` for points at or below the limit, from `since` onward."""
    lookback_start = timestamp_literal(since - timedelta(microseconds=LOOKBACK))
    recent_readings = readings.filter(col("event_timestamp") >= lookback_start)
    return (
        apply_per_temperature_series(
            recent_readings, _with_grid_cell, CONTAINER_LANE_KEYS
        )
        .withColumn("event_timestamp", from_micros("at"))
        .filter(col("event_timestamp") >= timestamp_literal(since))
        .filter(col("temperature_c") <= LIMIT_C)
        .join(model, CELL_KEYS)
        .select(
            *CONTAINER_LANE_KEYS,
            "event_timestamp",
            "temperature_c",
            "breach_probability",
        )
    )


def high_risk_early_warning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
) -> DataFrame:
    """Predict which containers at or below 12 degrees will exceed that limit within two hours."""
    readings = RAW_TELEMETRY.read(spark, data_dir)
    train_readings = readings.filter(
        col("event_timestamp") < timestamp_literal(train_before)
    )
    model = Warehouse(spark, out_dir).replace(
        "models/early_warning", train_breach_model(train_readings)
    )
    return score_points(model, readings, train_before)
