"""Raw table maintenance: deduplicate redelivered readings and measure ingestion lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, expr, lit, zeroifnull

from frostline.functions.columns import all_not_null
from frostline.functions.times import (
    SECOND,
    date_of,
    floor_to,
    micros_between,
    to_micros,
)
from frostline.operators.measures import max_measure
from frostline.operators.quantiles import values_at_ranks
from frostline.operators.timeline import Timeline, apply_per_timeline
from frostline.sources.scratch import materialize
from frostline.sources.tables import RAW_TELEMETRY, READING_COLUMNS
from frostline.sources.warehouse import Warehouse

_LAG_SECONDS_PER_SLICE = 100_000


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return distinct readings with their earliest `ingested_at`, `copies` and `event_date`."""
    return (
        readings.groupBy(*READING_COLUMNS)
        .agg(F.min("ingested_at").alias("ingested_at"), count("*").alias("copies"))
        .withColumn("event_date", date_of("event_timestamp"))
    )


def _count_out_of_order_per_day(timestamped_readings: DataFrame) -> DataFrame:
    """Count readings ingested after a newer event from the same container, per ingestion date."""

    def find_out_of_order(df: DataFrame, timeline: Timeline) -> DataFrame:
        measures = {"newest": max_measure("event_timestamp")}
        with_running_max = timeline.despite_crowds(
            timeline.running, df, measures, strict=True
        )
        return with_running_max.filter("newest > event_timestamp").select("ingest_date")

    arrivals = timestamped_readings.filter(all_not_null("container_id")).select(
        "container_id",
        to_micros("ingested_at").alias("at"),
        "event_timestamp",
        "ingest_date",
    )
    return (
        apply_per_timeline(arrivals, ["container_id"], find_out_of_order)
        .groupBy("ingest_date")
        .agg(count("*").alias("overtaken"))
    )


def _compute_daily_lag_stats(timestamped_readings: DataFrame) -> DataFrame:
    """Compute daily counts and exact lag percentiles from a histogram with one-second buckets."""
    lag_micros = floor_to(micros_between("event_timestamp", "ingested_at"), SECOND)
    lag_seconds = call_function("div", lag_micros, lit(SECOND)).alias("value")
    histogram = materialize(
        timestamped_readings.groupBy("ingest_date", lag_seconds).agg(
            count("*").alias("copies")
        ),
        "lags",
    )
    daily_totals = histogram.groupBy("ingest_date").agg(
        F.sum("copies").alias("readings"),
        expr("sum(if(value < 0, copies, 0))").alias("future_readings"),
    )
    ranks = {
        "median_lag_seconds": expr("ceil(readings * 0.5)"),
        "p95_lag_seconds": expr("ceil(readings * 0.95)"),
        "max_lag_seconds": col("readings"),
    }
    return values_at_ranks(
        histogram, daily_totals, ["ingest_date"], ranks, _LAG_SECONDS_PER_SLICE
    )


def measure_ingestion_lag(readings: DataFrame) -> DataFrame:
    """Return event-to-ingestion lag in seconds and out-of-order counts per ingestion date."""
    timestamped_readings = readings.filter(
        all_not_null("event_timestamp", "ingested_at")
    ).withColumn("ingest_date", date_of("ingested_at"))
    return (
        _compute_daily_lag_stats(timestamped_readings)
        .join(_count_out_of_order_per_day(timestamped_readings), "ingest_date", "left")
        .select(
            "ingest_date",
            "readings",
            "future_readings",
            zeroifnull("overtaken").alias("out_of_order_readings"),
            "median_lag_seconds",
            "p95_lag_seconds",
            "max_lag_seconds",
        )
    )


def deduplicate_raw_telemetry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the raw telemetry, partitioned by event date."""
    deduplicated = deduplicate_readings(RAW_TELEMETRY.read(spark, data_dir))
    return Warehouse(spark, out_dir).replace(
        "deduplicated_telemetry", deduplicated, "event_date"
    )


def ingestion_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag and the number of out-of-order readings."""
    return measure_ingestion_lag(RAW_TELEMETRY.read(spark, data_dir))
