"""Point-in-time snapshots of in-transit cargo, using only readings ingested by each midnight."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from frostline.functions import risk
from frostline.functions.columns import as_column, all_not_null
from frostline.functions.times import date_of, hours_between
from frostline.plans.models.route import get_longest_travel_times
from frostline.sources.tables import LANE, RAW_TELEMETRY, ROUTE_DISTANCES, SHIPMENTS

UNOBSERVED = "UNOBSERVED"


def _next_midnight(timestamp: Column | str) -> Column:
    """Return the date of the first midnight at or after `timestamp`."""
    return date_of(as_column(timestamp) - expr("INTERVAL 1 MICROSECOND")) + 1


def _explode_days(
    start: Column, stop: Column, first_day: date, last_day: date
) -> Column:
    """Explode `[start, stop)` into one row per reporting day. A null `stop` is open-ended."""
    range_start = greatest(start, lit(first_day))
    range_end = least(stop - 1, lit(last_day))
    return explode(when(range_start <= range_end, sequence(range_start, range_end)))


def _get_latest_daily_readings(
    readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the latest reading measured and ingested by midnight, per container and `day`.

    Readings are pre-aggregated to one per container and day before the shuffle, so even a hot
    key's row count is bounded by the number of days.
    """
    known_from = _next_midnight(greatest("event_timestamp", "ingested_at"))
    reading = struct("event_timestamp", (-risk.shelf_life_hours()).alias("urgency"))
    container_window = Window.partitionBy("container_id").orderBy("known_from")
    return (
        readings.filter(all_not_null("container_id", "event_timestamp", "ingested_at"))
        .filter(known_from <= last_day)
        .groupBy(
            "container_id", greatest(known_from, lit(first_day)).alias("known_from")
        )
        .agg(F.max(reading).alias("reading"))
        .withColumn("newest", F.max("reading").over(container_window))
        .withColumn("until", lead("known_from").over(container_window))
        .select(
            "container_id",
            _explode_days(col("known_from"), col("until"), first_day, last_day).alias(
                "day"
            ),
            "newest.event_timestamp",
            (-col("newest.urgency")).alias("shelf_life"),
        )
    )


def aggregate_cargo_by_status(
    shipments: DataFrame,
    readings: DataFrame,
    routes: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Aggregate in-transit shipment count and weight by midnight, destination and `load_status`.

    A load is at risk if the planned travel time remaining at its latest reading is at least that
    reading's shelf life. A load with no reading since dispatch is `UNOBSERVED`.
    """
    transit_days = _explode_days(
        _next_midnight("dispatched_at"),
        _next_midnight("arrived_at"),
        first_day,
        last_day,
    )
    remaining_hours = col("travel_time_hours") - hours_between(
        "dispatched_at", "event_timestamp"
    )
    is_observed = col("event_timestamp") >= col("dispatched_at")
    status = when(
        is_observed, risk.container_status("shelf_life", remaining_hours)
    ).otherwise(UNOBSERVED)
    return (
        shipments.filter(all_not_null("dispatched_at"))
        .join(get_longest_travel_times(routes), LANE, "left")
        .withColumn("day", transit_days)
        .join(
            _get_latest_daily_readings(readings, first_day, last_day),
            ["container_id", "day"],
            "left",
        )
        .groupBy(
            col("day").cast("timestamp_ntz").alias("snapshot_at"),
            "destination",
            status.alias("load_status"),
        )
        .agg(count("*").alias("shipment_count"), F.sum("load_kg").alias("load_kg"))
    )


def cargo_at_risk_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 2),
    last_day: date = date(2025, 3, 29),
) -> DataFrame:
    """Report in-transit cargo and the amount at risk of spoiling en route, per day and market."""
    input_dfs = (
        table.read(spark, data_dir)
        for table in (SHIPMENTS, RAW_TELEMETRY, ROUTE_DISTANCES)
    )
    return aggregate_cargo_by_status(*input_dfs, first_day, last_day)
