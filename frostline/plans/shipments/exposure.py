"""Per-shipment exposure metrics between dispatch and arrival."""

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    try_divide,
    when,
    zeroifnull,
)

from frostline.functions import health, risk
from frostline.functions.times import HOUR, hours_between, to_micros
from frostline.operators.intervals import OPEN_END, aggregate_intervals
from frostline.operators.measures import Measures, max_measure, min_measure, total
from frostline.operators.timeline import Timeline
from frostline.plans.conditions.points import (
    CONTAINER_KEYS,
    select_timestamped_readings,
)
from frostline.plans.ingest.messages import temperature_in_bounds
from frostline.plans.models.margin import price_book
from frostline.sources.tables import RAW_TELEMETRY, SHIPMENTS

# Mean kinetic temperature constants, in K: standard activation energy / gas constant, and 0 Celsius.
ACTIVATION_KELVIN = 10_000
ZERO_CELSIUS_KELVIN = 273.15

HOURS_COLUMNS = {status: f"{status.lower()}_hours" for status in health.HEALTH_STATUSES}
_HEALTH_LEVELS = range(len(health.HEALTH_STATUSES))


def valid_temperature() -> Column:
    """Return the reading's temperature, or null if it is out of bounds (a sensor error)."""
    temperature = col("temperature_c")
    return when(temperature_in_bounds(temperature), temperature)


def aggregate_shipment_readings(
    shipments: DataFrame,
    readings: DataFrame,
    measures: Measures,
    join_keys: Sequence[str] = CONTAINER_KEYS,
) -> DataFrame:
    """Aggregate `measures` by `shipment_id`, omitting shipments with no readings.

    Readings match a shipment on `join_keys` from dispatch to arrival inclusive. The interval is
    open-ended while the shipment is in transit. A reading can match several overlapping shipments.
    """
    trips = shipments.select(
        "shipment_id",
        *join_keys,
        to_micros("dispatched_at").alias("first"),
        coalesce(to_micros("arrived_at"), lit(OPEN_END)).alias("last"),
    )
    points = select_timestamped_readings(
        readings, join_keys, *dict.fromkeys(m.column for m in measures.values())
    )
    return aggregate_intervals(points, trips, join_keys, measures).select(
        "shipment_id", *measures
    )


def build_cold_chain_report(shipments: DataFrame, readings: DataFrame) -> DataFrame:
    """Return reading counts, sensor extremes and mean kinetic temperature for every shipment."""
    temperature = valid_temperature()
    enriched_readings = readings.withColumns(
        {
            "one": lit(1),
            "high": risk.exceeds_high_limits().cast("int"),
            "believable_c": temperature,
            "reaction_rate": exp(
                -ACTIVATION_KELVIN / (temperature + ZERO_CELSIUS_KELVIN)
            ),
            "measured": temperature.isNotNull().cast("int"),
        }
    )
    measures = {
        "readings": total("one"),
        "high_readings": total("high"),
        "min_temp_c": min_measure("believable_c"),
        "max_temp_c": max_measure("believable_c"),
        "rate_sum": total("reaction_rate"),
        "rate_count": total("measured"),
        "max_vibration_g": max_measure("vibration_g"),
    }
    mean_rate = try_divide("rate_sum", "rate_count")
    mean_kinetic_temp = ACTIVATION_KELVIN / -ln(mean_rate) - ZERO_CELSIUS_KELVIN
    # Clamp to the observed range: rounding errors can push a constant temperature's mean outside it.
    mean_kinetic_temp = least(greatest(mean_kinetic_temp, "min_temp_c"), "max_temp_c")
    shipment_metrics = aggregate_shipment_readings(
        shipments, enriched_readings, measures
    )
    return shipments.join(shipment_metrics, "shipment_id", "left").select(
        "shipment_id",
        zeroifnull("readings").alias("readings"),
        zeroifnull("high_readings").alias("high_readings"),
        "min_temp_c",
        "max_temp_c",
        mean_kinetic_temp.alias("mean_kinetic_temp_c"),
        "max_vibration_g",
    )


def _compute_health_intervals(rows: DataFrame, history: Timeline) -> DataFrame:
    """Assign the duration until a container's next timestamp to the current worst health level."""
    points = history.neighbours(history.points(rows, F.max("level").alias("level")))
    interval_end = coalesce("following.at", "at")
    level_columns = {}
    for level in _HEALTH_LEVELS:
        is_at_level = col("level") == level
        level_columns[f"span_{level}"] = when(
            is_at_level, interval_end - col("at")
        ).otherwise(0)
        level_columns[f"seen_{level}"] = when(is_at_level, col("at"))
    return points.withColumns({"until": interval_end, **level_columns}).drop(
        "previous", "following"
    )


def compute_hours_by_health(shipments: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the hours spent in each health status for each completed shipment with readings.

    The worst status at a timestamp applies until the container's next timestamp. These intervals
    are summed per shipment, then the last one is adjusted to end at arrival.
    """
    health_readings = select_timestamped_readings(
        readings, CONTAINER_KEYS, health.health_level().alias("level")
    )
    completed_trips = shipments.select(
        "shipment_id",
        "container_id",
        to_micros("dispatched_at").alias("first"),
        (to_micros("arrived_at") - 1).alias("last"),
    )
    measures = {
        "last_instant": max_measure("at"),
        "counted_until": max_measure("until"),
        **{f"micros_{level}": total(f"span_{level}") for level in _HEALTH_LEVELS},
        **{
            f"last_seen_{level}": max_measure(f"seen_{level}")
            for level in _HEALTH_LEVELS
        },
    }
    return aggregate_intervals(
        health_readings,
        completed_trips,
        CONTAINER_KEYS,
        measures,
        _compute_health_intervals,
    ).selectExpr(
        "shipment_id",
        *[
            f"(micros_{level} + if(last_seen_{level} = last_instant, last + 1 - counted_until, 0))"
            f" / {HOUR} AS {name}"
            for level, name in enumerate(HOURS_COLUMNS.values())
        ],
    )


def compute_cumulative_spoilage(shipments: DataFrame, readings: DataFrame) -> DataFrame:
    """Extend `compute_hours_by_health` with the share of value left after compounded spoilage."""
    remaining_share = prod(
        F.pow(float(1 - health.HOURLY_SPOILAGE_RATES[status]), hours_col)
        for status, hours_col in HOURS_COLUMNS.items()
    )
    return compute_hours_by_health(shipments, readings).withColumn(
        "remaining_share", remaining_share
    )


def compute_first_alert_gains(
    shipments: DataFrame, readings: DataFrame, price_book: DataFrame
) -> DataFrame:
    """Return shipments that would have gained from rerouting at their first high-risk reading."""
    spoilage_rate = lit(health.HOURLY_SPOILAGE_RATES[health.HIGH_RISK])
    margin = health.reroute_margin(
        "primary_price_usd", "secondary_price_usd", spoilage_rate
    )
    commodity_margins = price_book.select(
        "commodity", health.to_cents(margin).alias("arbitrage_margin_usd")
    )
    candidates = shipments.join(
        commodity_margins.filter("arbitrage_margin_usd > 0"), "commodity"
    )
    first_alerts = aggregate_shipment_readings(
        candidates,
        readings.filter(health.is_high_risk()),
        {"first_alert_at": min_measure("event_timestamp")},
    )
    return candidates.join(first_alerts, "shipment_id").select(
        "shipment_id",
        "commodity",
        "first_alert_at",
        "arbitrage_margin_usd",
        expr("arbitrage_margin_usd * load_kg").cast("decimal(18,2)").alias("gain_usd"),
        hours_between("first_alert_at", "arrived_at").alias("lead_hours"),
    )


def shipment_cold_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shipment's cold-chain conditions in transit."""
    return build_cold_chain_report(
        SHIPMENTS.read(spark, data_dir), RAW_TELEMETRY.read(spark, data_dir)
    )


def shipment_cumulative_spoilage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each completed shipment's value remaining on arrival."""
    return compute_cumulative_spoilage(
        SHIPMENTS.read(spark, data_dir), RAW_TELEMETRY.read(spark, data_dir)
    )


def shipment_reroute_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain in USD and the lead time of each shipment's first arbitrage alert."""
    shipments = SHIPMENTS.read(spark, data_dir)
    readings = RAW_TELEMETRY.read(spark, data_dir)
    return compute_first_alert_gains(shipments, readings, price_book(spark))
