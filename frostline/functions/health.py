"""Business rules for the margin models: cargo health, spoilage rates and reroute margins.

Unlike the route rules, these treat `temperature_c` and `humidity_pct` as rounded to two decimals
and use different thresholds. Null values never exceed a threshold.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from frostline.functions.columns import as_column, cache_expression, first_match

# Health statuses from best to worst, and the fraction of cargo value lost per hour for each.
HEALTH_STATUSES = OPTIMAL, MEDIUM_RISK, HIGH_RISK = (
    "OPTIMAL",
    "MEDIUM_RISK",
    "HIGH_RISK",
)
HOURLY_SPOILAGE_RATES = {
    OPTIMAL: Decimal("0.02"),
    MEDIUM_RISK: Decimal("0.08"),
    HIGH_RISK: Decimal("0.18"),
}

# Recommended actions, depending on whether the cargo would earn more at the secondary market.
RECOMMEND_REROUTE = "RECOMMEND_REROUTE"
MAINTAIN_ROUTE = "MAINTAIN_ROUTE"

# Thresholds above which the health status is downgraded.
MEDIUM_RISK_TEMPERATURE_C = 8
HIGH_RISK_TEMPERATURE_C = 12
HIGH_RISK_HUMIDITY_PCT = 85


def _rounds_above(sensor_col: str, threshold: int) -> Column:
    """Check whether the value, rounded half up to two decimals, exceeds `threshold`.

    Shifting the threshold instead of rounding the value allows Parquet predicate pushdown,
    and works for both raw and already rounded readings.
    """
    return col(sensor_col) >= float(threshold + Decimal("0.005"))


@cache_expression
def is_high_risk() -> Column:
    """Return true if the reading's health status is HIGH_RISK, otherwise false or null."""
    is_high_temperature = _rounds_above("temperature_c", HIGH_RISK_TEMPERATURE_C)
    return is_high_temperature | _rounds_above("humidity_pct", HIGH_RISK_HUMIDITY_PCT)


@cache_expression
def health_level() -> Column:
    """Return the reading's health as an index into `HEALTH_STATUSES`; higher is worse."""
    is_elevated_temperature = _rounds_above("temperature_c", MEDIUM_RISK_TEMPERATURE_C)
    return first_match([(is_high_risk(), 2), (is_elevated_temperature, 1)], 0)


def health_label(level: Column | str) -> Column:
    """Map a `health_level` to its status label, preserving nulls."""
    return get(lit(list(HEALTH_STATUSES)), level)


def hourly_spoilage_rate(status: Column | str) -> Column:
    """Return the hourly spoilage rate for a health status."""
    status = as_column(status)
    cases = [(status == label, rate) for label, rate in HOURLY_SPOILAGE_RATES.items()]
    return first_match(cases).cast("decimal(3,2)")


def degraded_payout(primary_price: Column | str, spoilage_rate: Column | str) -> Column:
    """Return the exact primary market payout in dollars per kg after one hour of spoilage."""
    return as_column(primary_price) * (1 - as_column(spoilage_rate))


def reroute_margin(
    primary_price: Column | str,
    secondary_price: Column | str,
    spoilage_rate: Column | str,
) -> Column:
    """Return the exact gain in dollars per kg from rerouting to the secondary market."""
    return as_column(secondary_price) - degraded_payout(primary_price, spoilage_rate)


def to_cents(amount: Column) -> Column:
    """Round an exact amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2).cast("decimal(10,2)")
