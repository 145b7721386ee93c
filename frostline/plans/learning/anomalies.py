"""Score sensor anomalies against per-container and per-commodity baselines.

Each commodity's quartiles define a baseline that is robust to faults. It is then adjusted per
container using that container's inliers, which carry more weight as their count grows. A container
that always runs slightly warm is therefore not flagged, but one that is faulty for a whole trip is.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from frostline.functions import risk
from frostline.functions.columns import first_match
from frostline.operators.skew import join_group_values, null_safe_join
from frostline.plans.fleet.estimates import PERCENTILE_ACCURACY
from frostline.sources.scratch import materialize
from frostline.sources.tables import RAW_TELEMETRY, READING_COLUMNS

# Minimum spread per sensor, in its own unit, so a stuck sensor cannot yield a near-zero spread.
MIN_SPREADS = {"temperature_c": 0.2, "humidity_pct": 1.0, "vibration_g": 0.1}
DEVIATION_COLUMNS = {
    sensor: f"{sensor.split('_')[0]}_deviation" for sensor in MIN_SPREADS
}
ANOMALY_THRESHOLD = 4.0

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349
_PRIOR_READINGS = 20
_LOAD_KEYS = ["container_id", "commodity"]


def _baseline_struct(sensor: str, center: Column, spread: Column) -> Column:
    """Build the `<sensor>_norm` baseline struct, enforcing the sensor's minimum spread."""
    spread = greatest(spread, lit(MIN_SPREADS[sensor]))
    return struct(center.alias("center"), spread.alias("spread")).alias(
        f"{sensor}_norm"
    )


def _deviation(sensor: str) -> Column:
    """Return the z-score of the sensor value relative to its baseline."""
    return expr(f"({sensor} - {sensor}_norm.center) / {sensor}_norm.spread")


def compute_commodity_baselines(readings: DataFrame) -> DataFrame:
    """Compute each sensor's median and IQR-based standard deviation estimate per commodity."""

    def build_baseline(sensor: str) -> Column:
        quartiles = percentile_approx(sensor, [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
        return _baseline_struct(
            sensor, quartiles[1], (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR
        )

    return readings.groupBy("commodity").agg(*map(build_baseline, MIN_SPREADS))


def compute_container_baselines(readings: DataFrame) -> DataFrame:
    """Compute each sensor's baseline per container and commodity.

    The commodity baseline is shifted and scaled using the mean and variance of the container's
    inlier z-scores. Prior pseudo-observations shrink both estimates toward the commodity baseline.
    """

    def build_baseline(sensor: str) -> Column:
        z_score = _deviation(sensor)
        inlier_z = when(F.abs(z_score) <= ANOMALY_THRESHOLD, z_score)
        weight = count(inlier_z) + _PRIOR_READINGS
        mean = zeroifnull(F.sum(inlier_z)) / weight
        variance = (
            zeroifnull(F.sum(inlier_z * inlier_z)) + _PRIOR_READINGS
        ) / weight - mean * mean
        center = F.max(f"{sensor}_norm.center")
        spread = F.max(f"{sensor}_norm.spread")
        return _baseline_struct(sensor, center + mean * spread, sqrt(variance) * spread)

    commodity_baselines = materialize(
        compute_commodity_baselines(readings), "commodity-norms"
    )
    joined = null_safe_join(readings, commodity_baselines, ["commodity"])
    return joined.groupBy(*_LOAD_KEYS).agg(*map(build_baseline, MIN_SPREADS))


def score_readings(readings: DataFrame) -> DataFrame:
    """Add a z-score per sensor to each reading, with the largest magnitude as `anomaly_score`.

    `main_sensor` names the highest-scoring sensor, and `missed_by_thresholds` flags anomalies that
    the fixed thresholds do not rate HIGH. A reading whose sensor values are all null scores 0.
    """
    z_scores = [
        _deviation(sensor).alias(name) for sensor, name in DEVIATION_COLUMNS.items()
    ]
    abs_z_scores = {sensor: F.abs(name) for sensor, name in DEVIATION_COLUMNS.items()}
    score = col("anomaly_score")
    return (
        join_group_values(readings, compute_container_baselines(readings), _LOAD_KEYS)
        .select(*READING_COLUMNS, *z_scores)
        .withColumn("anomaly_score", greatest(*abs_z_scores.values(), lit(0.0)))
        .withColumns(
            {
                "main_sensor": first_match(
                    (abs_z == score, name) for name, abs_z in abs_z_scores.items()
                ),
                "is_anomaly": score > ANOMALY_THRESHOLD,
                "missed_by_thresholds": (score > ANOMALY_THRESHOLD)
                & ~risk.exceeds_high_limits(),
            }
        )
    )


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each reading to detect faults that fixed thresholds miss."""
    return score_readings(RAW_TELEMETRY.read(spark, data_dir))
