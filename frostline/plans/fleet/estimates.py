"""Approximate aggregations over the full history, for dashboard metrics that need not be exact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from frostline.functions.columns import all_not_null
from frostline.functions.times import date_of
from frostline.sources.tables import RAW_TELEMETRY, SENSOR_COLUMNS

# Relative error is at most 1/1000 for percentile ranks and about 0.8% for distinct counts.
PERCENTILE_ACCURACY = 1000
SKETCH_PRECISION_BITS = 14


def estimate_sensor_percentiles(
    readings: DataFrame, percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Estimate each sensor's percentiles per commodity, using sketches merged across tasks."""
    quantiles = [percentile / 100 for percentile in percentiles]
    sensor_aggs = [
        struct(
            lit(sensor).alias("sensor"),
            count(sensor).alias("readings"),
            percentile_approx(sensor, quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for sensor in SENSOR_COLUMNS
    ]
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        readings.groupBy("commodity")
        .agg(array(*sensor_aggs).alias("sensors"))
        .select("commodity", inline("sensors"))
        .select("*", explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select("commodity", "sensor", "percentile", "readings", "estimate")
    )


def estimate_active_containers(readings: DataFrame) -> DataFrame:
    """Estimate distinct containers per destination for each day and its trailing 7-day window.

    Weekly counts merge the daily HyperLogLog sketches, so readings are scanned and aggregated once.
    """
    # HLL sketches ignore empty strings, which are valid IDs here, so hash the ID first.
    sketch = hll_sketch_agg(xxhash64("container_id"), SKETCH_PRECISION_BITS)
    is_same_day = col("days_later") == 0
    return (
        readings.filter(all_not_null("container_id", "destination", "event_timestamp"))
        .groupBy("destination", date_of("event_timestamp").alias("day"))
        .agg(count("*").alias("readings"), sketch.alias("sketch"))
        .withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy("destination", date_add("day", "days_later").alias("event_date"))
        .agg(
            F.sum(when(is_same_day, col("readings"))).alias("readings"),
            F.sum(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "containers_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("containers_week"),
        )
        .filter(all_not_null("readings"))
        .withColumn("containers_week", greatest("containers_day", "containers_week"))
    )


def find_heavy_hitters(readings: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the container IDs with more than `1 / share_denominator` of a day's ingested rows.

    Partial aggregation before the shuffle keeps exact counts cheap enough to use.
    """
    container_counts = (
        readings.select(date_of("ingested_at").alias("ingest_date"), "container_id")
        .filter("ingest_date IS NOT NULL AND container_id IS NOT NULL")
        .groupBy("ingest_date", "container_id")
        .agg(count("*").alias("estimated_readings"))
    )
    daily_totals = container_counts.groupBy("ingest_date").agg(
        F.sum("estimated_readings").alias("day_readings")
    )
    # The totals have only one row per day, so they are safe to broadcast.
    return container_counts.join(broadcast(daily_totals), "ingest_date").filter(
        col("estimated_readings") * share_denominator > col("day_readings")
    )


def approx_sensor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of temperature, humidity and vibration per commodity."""
    return estimate_sensor_percentiles(RAW_TELEMETRY.read(spark, data_dir))


def approx_active_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many containers were bound for each market, per day and trailing week."""
    return estimate_active_containers(RAW_TELEMETRY.read(spark, data_dir))


def approx_chatty_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with excessive daily volume, such as a shared factory ID or a looping logger."""
    return find_heavy_hitters(RAW_TELEMETRY.read(spark, data_dir))
