"""Estimate each commodity's baseline transport temperature using iterative sigma clipping.

Readings are aggregated once into a histogram of distinct temperatures. Low-cardinality commodities
are each clipped to convergence within a single task. Hot keys stay distributed and are clipped
together, with one aggregation per iteration.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, greatest, lit, sqrt

from frostline.functions.columns import all_not_null
from frostline.operators.skew import hot_keys
from frostline.sources.scratch import materialize
from frostline.sources.tables import RAW_TELEMETRY, create_literal_df

BASELINE_SCHEMA = (
    "commodity string, readings bigint, kept_readings bigint, mean_temp_c double, "
    "stddev_temp_c double, min_temp_c double, max_temp_c double"
)
# Prevent floating-point error from clipping values that lie exactly on the threshold.
_ROUNDING_TOLERANCE = 1 + 1e-12


def _sigma_clip_in_pandas(histogram: DataFrame, sigma_threshold: float) -> DataFrame:
    def clip_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("value")
        values = group["value"].to_numpy()
        weights = group["copies"].to_numpy()
        while True:
            mean = values[0] + np.average(values - values[0], weights=weights)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=weights))
            inlier_mask = np.abs(values - mean) <= sigma_threshold * stddev
            if inlier_mask.all():
                counts = (group["copies"].sum(), weights.sum())
                row = (
                    group["commodity"].iloc[0],
                    *counts,
                    mean,
                    stddev,
                    values[0],
                    values[-1],
                )
                return pd.DataFrame([row])
            values = values[inlier_mask]
            weights = weights[inlier_mask]

    return histogram.groupBy("commodity").applyInPandas(clip_group, BASELINE_SCHEMA)


def _collect_baseline_stats(inliers: DataFrame) -> list[Row]:
    """Collect one row of baseline statistics per commodity.

    `inliers` must include the commodity's total `readings` and previous `mean_temp_c`. Moments are
    computed around that mean to keep the variance numerically stable.
    """
    offset = col("value") - col("mean_temp_c")
    weight = col("copies")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = (
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset
    )
    return (
        inliers.groupBy("commodity", "readings")
        .agg(
            F.sum(weight).alias("kept_readings"),
            first("mean_temp_c") + mean_offset,
            sqrt(greatest(variance, lit(0.0))),
            F.min("value"),
            F.max("value"),
        )
        .collect()
    )


def _sigma_clip_distributed(histogram: DataFrame, sigma_threshold: float) -> DataFrame:
    """Sigma-clip hot keys in Spark, collecting only one row per commodity in each iteration."""
    in_current_range = expr("value BETWEEN min_temp_c AND max_temp_c")
    is_constant = expr("min_temp_c = max_temp_c")
    within_threshold = (
        expr("abs(value - mean_temp_c)") <= col("stddev_temp_c") * sigma_threshold
    )
    initial_stats = histogram.groupBy("commodity").agg(
        F.sum("copies").alias("readings"),
        expr("sum(copies * value) / sum(copies)").alias("mean_temp_c"),
    )
    stats = _collect_baseline_stats(
        histogram.join(materialize(initial_stats, "unclipped"), "commodity")
    )
    while True:
        baselines = create_literal_df(histogram.sparkSession, stats, BASELINE_SCHEMA)
        joined = histogram.join(baselines, "commodity")
        next_stats = _collect_baseline_stats(
            joined.where(in_current_range & (within_threshold | is_constant))
        )
        if sum(row.kept_readings for row in next_stats) == sum(
            row.kept_readings for row in stats
        ):
            return baselines
        stats = next_stats


def compute_sigma_clipped_baselines(
    readings: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute temperature statistics per commodity after sigma clipping at `num_stddevs`."""
    if num_stddevs < 1:
        raise ValueError("fewer than one standard deviation could discard every value")
    histogram = materialize(
        readings.where(all_not_null("commodity", "temperature_c"))
        .groupBy("commodity", col("temperature_c").alias("value"))
        .agg(count("*").alias("copies")),
        "temperatures",
    )
    sigma_threshold = num_stddevs * _ROUNDING_TOLERANCE
    is_hot_key = hot_keys(histogram, ["commodity"])
    if is_hot_key is None:
        return _sigma_clip_in_pandas(histogram, sigma_threshold)
    return _sigma_clip_in_pandas(
        histogram.where(~is_hot_key), sigma_threshold
    ).unionByName(_sigma_clip_distributed(histogram.where(is_hot_key), sigma_threshold))


def robust_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a baseline temperature per commodity that is robust to faults and sensor errors."""
    return compute_sigma_clipped_baselines(RAW_TELEMETRY.read(spark, data_dir))
