"""Boundary tests for the business rules, with hand-computed expected values."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import struct

from frostline.functions import health, risk, times
from frostline.functions.numbers import format_plain_decimal, round_half_up
from frostline.plans.alerts.arbitrage import build_arbitrage_alerts
from frostline.plans.models import margin
from frostline.sources.tables import RAW_TELEMETRY, create_literal_df
from tests.support import create_df, make_reading, session_settings

# Inputs: temperature, humidity. Expected: risk class, shelf life, spoilage rate, health status.
CLASSIFICATIONS = [
    (8.0, 85.0, "LOW", 48, "0.02", "OPTIMAL"),
    (8.005, 70.0, "LOW", 48, "0.08", "MEDIUM_RISK"),
    (10.0, 70.0, "LOW", 48, "0.08", "MEDIUM_RISK"),
    (10.01, 70.0, "MEDIUM", 24, "0.08", "MEDIUM_RISK"),
    (12.0, 70.0, "MEDIUM", 24, "0.08", "MEDIUM_RISK"),
    (12.004, 70.0, "HIGH", 16, "0.08", "MEDIUM_RISK"),
    (12.005, 70.0, "HIGH", 16, "0.18", "HIGH_RISK"),
    (15.0, 70.0, "HIGH", 16, "0.18", "HIGH_RISK"),
    (15.01, 70.0, "HIGH", 8, "0.18", "HIGH_RISK"),
    (5.0, 85.004, "MEDIUM", 24, "0.02", "OPTIMAL"),
    (5.0, 85.01, "MEDIUM", 24, "0.18", "HIGH_RISK"),
    (5.0, 90.0, "MEDIUM", 24, "0.18", "HIGH_RISK"),
    (5.0, 90.01, "HIGH", 16, "0.18", "HIGH_RISK"),
    (5.0, 95.0, "HIGH", 16, "0.18", "HIGH_RISK"),
    (5.0, 95.01, "HIGH", 8, "0.18", "HIGH_RISK"),
    (None, 96.0, "HIGH", 8, "0.18", "HIGH_RISK"),
    (None, None, "LOW", 48, "0.02", "OPTIMAL"),
]

# Expected payout and margin at 5, 9 and 13 degrees Celsius.
MARGINS = {
    "Avocado": ["4.41 -0.61", "4.14 -0.34", "3.69 0.11"],
    "Mango": ["3.14 -0.44", "2.94 -0.24", "2.62 0.08"],
    "Banana": ["1.76 -0.36", "1.66 -0.26", "1.48 -0.08"],
    "Tomato": ["2.06 -0.46", "1.93 -0.33", "1.72 -0.12"],
}


def evaluate(spark, values, data_type, expression):
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_risk_and_health_rules_apply_their_own_thresholds(spark):
    sensor_values = [case[:2] for case in CLASSIFICATIONS]
    status = health.health_label(health.health_level())
    rate = health.hourly_spoilage_rate(status).cast("string")
    df = create_literal_df(
        spark, sensor_values, "temperature_c double, humidity_pct double"
    )
    rows = df.select(
        "*", risk.risk_class(), risk.shelf_life_hours(), rate, status
    ).collect()
    assert [tuple(row) for row in rows] == CLASSIFICATIONS


@pytest.mark.parametrize("commodity", MARGINS)
def test_margins_at_list_prices(spark, commodity):
    readings = [
        make_reading(commodity=commodity, temperature_c=t) for t in (5.0, 9.0, 13.0)
    ]
    margins_df = margin.compute_margins_from_readings(
        create_df(spark, RAW_TELEMETRY, readings)
    )
    rows = margins_df.orderBy("arbitrage_margin_usd").collect()
    actual = [
        f"{row.expected_primary_payout_usd} {row.arbitrage_margin_usd}" for row in rows
    ]
    assert actual == MARGINS[commodity]
    for row in rows:
        assert (row.decision_action == "RECOMMEND_REROUTE") == (
            row.arbitrage_margin_usd > 0
        )


def test_margin_below_half_cent_recommends_reroute_without_alert(spark):
    prices = [("Avocado", Decimal("1.01"), Decimal("0.83"))]
    schema = "commodity string, primary_price_usd decimal(10,2), secondary_price_usd decimal(10,2)"
    readings_df = create_df(spark, RAW_TELEMETRY, [make_reading(temperature_c=20.0)])
    spoilage_df = margin.with_spoilage_rate(margin.normalize_readings(readings_df))
    margins_df = margin.compute_margins(
        spoilage_df, create_literal_df(spark, prices, schema)
    )
    assert margins_df.first().decision_action == "RECOMMEND_REROUTE"
    assert build_arbitrage_alerts(margins_df).isEmpty()


def test_price_book_effective_date_defaults_to_today(spark):
    today = datetime.now(timezone.utc).date()
    assert (
        today <= margin.price_book(spark).first().effective_date <= today + timedelta(1)
    )
    assert margin.price_book(spark, date(2020, 2, 2)).first().effective_date == date(
        2020, 2, 2
    )


@pytest.mark.parametrize("digits", [2, 3])
def test_round_half_up_uses_decimal_representation(spark, digits):
    rng = random.Random(digits)
    unscaled_values = [
        rng.randrange(-(10**exponent), 10**exponent)
        for exponent in range(1, 17)
        for _ in range(200)
    ]
    midpoints = [float(f"{unscaled}5e-{digits + 1}") for unscaled in unscaled_values]
    values = [
        math.nextafter(x, direction)
        for x in midpoints
        for direction in (-math.inf, x, math.inf)
    ]
    values += [
        0.0,
        -0.001,
        1.005,
        7.125,
        1e20,
        *(unscaled / 10**digits for unscaled in unscaled_values),
    ]
    step = Decimal(10) ** -digits
    expected = [float(Decimal(repr(x)).quantize(step, ROUND_HALF_UP)) for x in values]
    assert evaluate(spark, values, "double", round_half_up("x", digits)) == expected
    assert evaluate(spark, expected, "double", round_half_up("x", digits)) == expected


def test_doubles_are_formatted_without_scientific_notation(spark):
    expected = [
        "12.0",
        "0.0",
        "-127.0",
        "8.777777777777779",
        "0.0005",
        "-0.000123",
        "20000000.0",
    ]
    expected += [
        "12345678.9",
        "-12345678.0",
        "200000000000000000000000.0",
        "0.0000000002",
    ]
    expected += ["2827879384806159000.0", "0.000000000000000000000012345678901234567"]
    assert evaluate(
        spark, [*map(float, expected), None], "double", format_plain_decimal("x")
    ) == [*expected, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, zone):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    micros = times.to_micros("x")
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        result_struct = struct(
            micros, times.from_micros(micros), times.start_of_hour("x")
        )
        actual = evaluate(spark, timestamps, "timestamp_ntz", result_struct)
    for timestamp, row in zip(timestamps, actual):
        epoch_micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        assert tuple(row) == (
            epoch_micros,
            timestamp,
            timestamp.replace(minute=0, second=0, microsecond=0),
        )
