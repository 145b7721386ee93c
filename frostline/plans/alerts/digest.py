"""Prioritize rerouting alerts and render them as a text digest."""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    count_if,
    format_string,
    lit,
    sha2,
    substring,
)

from frostline.functions import risk, wire
from frostline.functions.numbers import format_plain_decimal
from frostline.operators.ranking import asc_nulls_last, add_global_row_number
from frostline.plans.models.route import RECOMMENDATION_COLUMNS

# Notification formatting: default title, separator line width and null placeholder.
DEFAULT_TITLE = "Cold Chain Alert"
RULE_WIDTH = 45
NULL_TEXT = "None"

# Display labels for the alert columns, and units for the measurement columns.
LABELS = {
    "container_id": "Container",
    "commodity": "Commodity",
    "origin": "Origin",
    "current_destination": "Current Destination",
    "alternative_market": "Recommended Market",
    "temperature_c": "Temperature",
    "humidity_pct": "Humidity",
    "container_status": "Container Status",
    "distance_km": "Distance",
    "travel_time_hours": "Travel Time",
    "price_per_kg": "Price/kg",
    "quality_premium": "Quality Premium",
    "reroute_recommendation": "Recommendation",
}
UNITS = {
    "temperature_c": "C",
    "humidity_pct": "%",
    "distance_km": "km",
    "travel_time_hours": "hours",
}

_HASH_DIGITS = 64
_DIGITS_PER_WORD = 16


@dataclass(frozen=True)
class AlertSet:
    """Numbered alerts with their counts and a content signature (empty if there are no alerts)."""

    alerts: DataFrame
    total: int
    urgent: int
    signature: str

    def subject(self, title: str) -> str:
        """Return the notification subject line for these alerts."""
        return f"[{title}] {self.urgent} urgent reroute(s) - {self.total} total recommendation(s)"


def _is_urgent() -> Column:
    return col("reroute_recommendation") == risk.REROUTE


def prioritize_alerts(recommendations: DataFrame) -> DataFrame:
    """Return the actionable recommendations, numbered in `alert_number` with urgent ones first."""
    recommendation = col("reroute_recommendation")
    actionable = recommendations.filter(
        recommendation.isin(risk.REROUTE, risk.CONSIDER)
    )
    order_cols = [_is_urgent().desc(), *asc_nulls_last("container_id")]
    return add_global_row_number(actionable, order_cols, "alert_number")


def summarize_alerts(alerts: DataFrame) -> AlertSet:
    """Compute the counts and content signature of numbered alerts in one aggregation.

    Each alert's SHA-256 is split into 64-bit words, which are summed exactly across alerts. The
    sums are order-independent, so the alerts do not need to be sorted or collected.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal values hash the same.
    hash_cols = [
        (col(n) + 0.0).alias(n) if n in UNITS else n for n in RECOMMENDATION_COLUMNS
    ]
    hashed = alerts.withColumn("hash", sha2(wire.json_object(*hash_cols), 256))
    word_sums = [
        F.sum(
            conv(substring("hash", start, _DIGITS_PER_WORD), 16, 10).cast(
                "decimal(38,0)"
            )
        )
        for start in range(1, _HASH_DIGITS, _DIGITS_PER_WORD)
    ]
    [row] = hashed.agg(count("*"), count_if(_is_urgent()), *word_sums).collect()
    total_count, urgent_count = row[:2]
    signature = (
        sha256(",".join(map(str, row)).encode()).hexdigest() if total_count else ""
    )
    return AlertSet(alerts, total_count, urgent_count, signature)


def format_alert_block() -> Column:
    """Format an alert as text: its number, one labelled line per value and a separator line."""
    lines, format_args = ["Alert #%s"], ["alert_number"]
    for name, label in LABELS.items():
        unit = f" {UNITS[name]}".replace("%", "%%") if name in UNITS else ""
        text = format_plain_decimal(name) if name in UNITS else col(name).cast("string")
        lines.append(f"{label}: %s{unit}")
        format_args.append(coalesce(text, lit(NULL_TEXT)))
    return format_string("\n".join([*lines, "-" * RULE_WIDTH]), *format_args)


def render_digest(alert_set: AlertSet, title: str = DEFAULT_TITLE) -> DataFrame:
    """Return one row per alert with its `alert_number`, the shared `subject` and its text `block`."""
    subject = lit(alert_set.subject(title)).alias("subject")
    return alert_set.alerts.select(
        "alert_number", subject, format_alert_block().alias("block")
    )
