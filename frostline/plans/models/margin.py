"""The margin models: does the secondary market pay more than a degraded load fetches?"""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_date, lit, upper, when

from frostline.functions import health
from frostline.functions.numbers import round_half_up
from frostline.plans.models.data_tests import DataTest, not_null, publish_test_results
from frostline.sources.tables import (
    RAW_TELEMETRY,
    SENSOR_COLUMNS,
    TEXT_COLUMNS,
    create_literal_df,
)
from frostline.sources.warehouse import publish_view

# US dollars per kg at the primary and at the secondary market.
LIST_PRICES = (
    ("Avocado", Decimal("4.50"), Decimal("3.80")),
    ("Mango", Decimal("3.20"), Decimal("2.70")),
    ("Banana", Decimal("1.80"), Decimal("1.40")),
    ("Tomato", Decimal("2.10"), Decimal("1.60")),
)
# Decimals kept of each sensor value.
SENSOR_DECIMALS = {"temperature_c": 2, "humidity_pct": 2, "vibration_g": 3}

SPOILAGE_RISK_TESTS = (
    *not_null("spoilage_risk", "container_id", "telemetry_at"),
    DataTest("spoilage_risk", "container_health_status", health.HEALTH_STATUSES),
)
ARBITRAGE_TESTS = not_null("arbitrage_margin", "container_id")


def price_book(spark: SparkSession, effective_date: date | None = None) -> DataFrame:
    """The list prices, dated with the day of the run unless another is given."""
    schema = "commodity string, primary_price_usd decimal(10,2), secondary_price_usd decimal(10,2)"
    dated = current_date() if effective_date is None else lit(effective_date)
    return create_literal_df(spark, LIST_PRICES, schema).withColumn(
        "effective_date", dated
    )


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Upper-case the id, round the sensor values and call the event time `telemetry_at`."""
    rounded = {
        name: round_half_up(name, digits) for name, digits in SENSOR_DECIMALS.items()
    }
    normalized = readings.withColumns(
        {"container_id": upper("container_id"), **rounded}
    )
    return normalized.withColumnRenamed("event_timestamp", "telemetry_at")


def with_spoilage_rate(normalized: DataFrame) -> DataFrame:
    """Each normalized reading with the load's health and hourly spoilage rate."""
    status = health.health_label(health.health_level())
    return normalized.withColumn("container_health_status", status).select(
        *TEXT_COLUMNS,
        *SENSOR_COLUMNS,
        "telemetry_at",
        health.hourly_spoilage_rate("container_health_status").alias(
            "hourly_spoilage_rate"
        ),
        "container_health_status",
    )


def compute_margins(rated: DataFrame, book: DataFrame) -> DataFrame:
    """Each reading of a listed commodity with its payout, margin and decision.

    The decision rests on the exact margin, so a gain of less than half a cent still counts.
    """
    payout = health.degraded_payout("primary_price_usd", "hourly_spoilage_rate")
    margin = health.reroute_margin(
        "primary_price_usd", "secondary_price_usd", "hourly_spoilage_rate"
    )
    action = when(margin > 0, health.RECOMMEND_REROUTE).otherwise(health.MAINTAIN_ROUTE)
    return rated.join(book, "commodity").select(
        *TEXT_COLUMNS,
        "telemetry_at",
        "container_health_status",
        "primary_price_usd",
        "secondary_price_usd",
        health.to_cents(payout).alias("expected_primary_payout_usd"),
        health.to_cents(margin).alias("arbitrage_margin_usd"),
        action.alias("decision_action"),
    )


def compute_margins_from_readings(readings: DataFrame) -> DataFrame:
    """The whole chain from raw readings, stored or streaming, to margins at list prices."""
    rated = with_spoilage_rate(normalize_readings(readings))
    return compute_margins(rated, price_book(readings.sparkSession))


class MarginModels(NamedTuple):
    """The margin models in build order, under the names SQL readers know them by."""

    normalized_telemetry: DataFrame
    price_book: DataFrame
    spoilage_risk: DataFrame
    arbitrage_margin: DataFrame


def publish_margin_models(readings: DataFrame) -> MarginModels:
    """Build the four margin models on the same readings and publish them as views."""
    normalized = publish_view("normalized_telemetry", normalize_readings(readings))
    book = publish_view("price_book", price_book(readings.sparkSession))
    rated = publish_view("spoilage_risk", with_spoilage_rate(normalized))
    margins = publish_view("arbitrage_margin", compute_margins(rated, book))
    return MarginModels(normalized, book, rated, margins)


def normalized_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the margin models' staging: readings with uniform ids and rounded values."""
    return publish_view(
        "normalized_telemetry", normalize_readings(RAW_TELEMETRY.read(spark, data_dir))
    )


def spoilage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and test every reading's health and spoilage rate."""
    rated = publish_view(
        "spoilage_risk", with_spoilage_rate(normalized_telemetry(spark, data_dir))
    )
    publish_test_results("spoilage_risk", rated, SPOILAGE_RISK_TESTS)
    return rated


def arbitrage_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and test what each reading's load would gain at the secondary market."""
    margins = publish_margin_models(
        RAW_TELEMETRY.read(spark, data_dir)
    ).arbitrage_margin
    publish_test_results("arbitrage_margin", margins, ARBITRAGE_TESTS)
    return margins
