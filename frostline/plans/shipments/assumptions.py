"""Validate the models' fixed parameters against actual shipment outcomes."""

import math
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, log1p

from frostline.functions import health, risk
from frostline.functions.columns import all_not_null
from frostline.functions.times import HOUR, MINUTE, micros_between
from frostline.operators.measures import max_measure
from frostline.operators.quantiles import values_at_ranks
from frostline.plans.shipments.exposure import (
    HOURS_COLUMNS,
    compute_hours_by_health,
    aggregate_shipment_readings,
)
from frostline.sources.scratch import materialize
from frostline.sources.tables import (
    LANE,
    RAW_TELEMETRY,
    ROUTE_DISTANCES,
    SHIPMENTS,
    create_literal_df,
)

# All thresholds used by either model family.
TEMPERATURE_THRESHOLDS_C = sorted(
    {limits.temperature_c for limits in risk.SHELF_LIFE_HOURS}
    | {health.MEDIUM_RISK_TEMPERATURE_C, health.HIGH_RISK_TEMPERATURE_C}
)
HUMIDITY_THRESHOLDS_PCT = sorted(
    {limits.humidity_pct for limits in risk.SHELF_LIFE_HOURS}
    | {health.HIGH_RISK_HUMIDITY_PCT}
)

_SINGULARITY_TOLERANCE = 1e-12


def planned_hours(routes: DataFrame) -> DataFrame:
    """Return the minimum listed travel time for each lane."""
    return routes.groupBy("origin", col("market").alias("destination")).agg(
        F.min("travel_time_hours").alias("planned_hours")
    )


def audit_travel_times(shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute each lane's planned, exact median and maximum travel time, and late shipment count."""
    duration = micros_between("dispatched_at", "arrived_at").alias("value")
    completed = shipments.filter(all_not_null(*LANE)).filter(
        "arrived_at > dispatched_at"
    )
    histogram = materialize(
        completed.groupBy(*LANE, duration).agg(count("*").alias("copies")), "durations"
    )
    late_count = (col("value") / HOUR > col("planned_hours")).cast("long") * col(
        "copies"
    )
    lane_stats = (
        histogram.join(planned_hours(routes), LANE, "left")
        .groupBy(*LANE, "planned_hours")
        .agg(
            F.sum("copies").alias("shipment_count"),
            F.sum(late_count).alias("late_shipments"),
        )
    )
    ranks = {
        "lower_middle": expr("(shipment_count + 1) div 2"),
        "upper_middle": expr("shipment_count div 2 + 1"),
        "longest": col("shipment_count"),
    }
    return values_at_ranks(histogram, lane_stats, LANE, ranks, MINUTE).select(
        *LANE,
        "planned_hours",
        "shipment_count",
        (expr("lower_middle + upper_middle") / (2 * HOUR)).alias("median_hours"),
        (col("longest") / HOUR).alias("max_hours"),
        "late_shipments",
    )


def backtest_thresholds(shipments: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute a confusion matrix for each threshold pair against the inspection results.

    Flagging depends only on a shipment's peak temperature and humidity, so all pairs are evaluated
    in a single pass.
    """

    def build_matrix_sql(temperature: int, humidity: int) -> str:
        is_flagged = f"((warmest > {temperature} OR dampest > {humidity}) IS TRUE)"
        return f"""struct(
            {temperature} AS temp_threshold_c,
            {humidity} AS humidity_threshold_pct,
            count_if({is_flagged} AND spoiled) AS true_positives,
            count_if({is_flagged} AND NOT spoiled) AS false_positives,
            count_if(NOT {is_flagged} AND spoiled) AS false_negatives,
            count_if(NOT {is_flagged} AND NOT spoiled) AS true_negatives)"""

    inspected = shipments.filter(all_not_null("spoiled"))
    peak_measures = {
        "warmest": max_measure("temperature_c"),
        "dampest": max_measure("humidity_pct"),
    }
    threshold_pairs = product(TEMPERATURE_THRESHOLDS_C, HUMIDITY_THRESHOLDS_PCT)
    return (
        aggregate_shipment_readings(inspected, readings, peak_measures)
        .join(inspected, "shipment_id")
        .agg(
            array(*[expr(build_matrix_sql(*pair)) for pair in threshold_pairs]).alias(
                "matrices"
            )
        )
        .select(inline("matrices"))
    )


def _solve_least_squares(gram: np.ndarray, moments: np.ndarray) -> list[float] | None:
    """Solve the normal equations, or return None if collinear columns prevent a unique fit."""
    column_norms = np.sqrt(np.diag(gram))
    if not column_norms.all():
        return None
    scaled_gram = gram / np.outer(column_norms, column_norms)
    if np.linalg.eigvalsh(scaled_gram).min() < _SINGULARITY_TOLERANCE:
        return None
    return (
        np.linalg.solve(scaled_gram, moments / column_norms) / column_norms
    ).tolist()


def calibrate_rates(shipments: DataFrame, readings: DataFrame) -> DataFrame:
    """Fit an hourly spoilage rate for each health status to the losses observed on arrival.

    Rates compound, so the log of the remaining fraction is linear in the hours in each status.
    Spark aggregates the sufficient statistics for least squares, and only those are collected.
    """
    labeled_shipments = shipments.filter("loss_pct >= 0 AND loss_pct < 100")
    training_data = compute_hours_by_health(labeled_shipments, readings).join(
        labeled_shipments, "shipment_id"
    )
    features = list(HOURS_COLUMNS.values())
    [stats] = (
        training_data.withColumn("target", -log1p(-col("loss_pct") / 100))
        .agg(
            count("*").alias("shipments"),
            array(*[F.sum(a) for a in features]).alias("hours"),
            array(*[expr(f"sum({a} * {b})") for a in features for b in features]).alias(
                "gram"
            ),
            array(*[expr(f"sum({a} * target)") for a in features]).alias("moments"),
        )
        .collect()
    )
    slopes = None
    if stats.shipments:
        slopes = _solve_least_squares(
            np.reshape(stats.gram, (len(features), -1)), np.array(stats.moments)
        )
    fitted_rates = (
        [-math.expm1(-slope) for slope in slopes] if slopes else [None] * len(features)
    )
    rows = [
        (status, rate, fitted_rates[i], stats.hours[i] or 0.0, stats.shipments)
        for i, (status, rate) in enumerate(health.HOURLY_SPOILAGE_RATES.items())
    ]
    schema = (
        "container_health_status string, current_rate decimal(3,2), fitted_rate double, "
        "hours double, shipment_count bigint"
    )
    return create_literal_df(shipments.sparkSession, rows, schema)


def lane_travel_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual travel times, since underestimates hide at-risk loads."""
    shipments = SHIPMENTS.read(spark, data_dir)
    routes = ROUTE_DISTANCES.read(spark, data_dir)
    return audit_travel_times(shipments, routes)


def risk_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each pair of the models' thresholds detects spoiled loads."""
    return backtest_thresholds(
        SHIPMENTS.read(spark, data_dir), RAW_TELEMETRY.read(spark, data_dir)
    )


def spoilage_rate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three hourly spoilage rates to inspected losses, to replace the hard-coded rates."""
    return calibrate_rates(
        SHIPMENTS.read(spark, data_dir), RAW_TELEMETRY.read(spark, data_dir)
    )
