"""Business rules for the route models: shelf life and the risk of spoilage before arrival.

These use the unrounded `temperature_c` and `humidity_pct`. Null values never exceed a limit.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from frostline.functions.columns import as_column, cache_expression, first_match


class Limits(NamedTuple):
    """Temperature and humidity limits; exceeding either one is a violation."""

    temperature_c: int
    humidity_pct: int

    def sql(self) -> str:
        """Return the `exceeded` predicate as a SQL string."""
        return f"temperature_c > {self.temperature_c} OR humidity_pct > {self.humidity_pct}"

    def exceeded(self) -> Column:
        """Return true if the reading exceeds either limit, otherwise false or null."""
        return expr(self.sql())


# Transport limits, most severe first, and the shelf life in hours when each is exceeded.
CRITICAL_LIMITS = Limits(15, 95)
HIGH_LIMITS = Limits(12, 90)
MEDIUM_LIMITS = Limits(10, 85)
SHELF_LIFE_HOURS = {CRITICAL_LIMITS: 8, HIGH_LIMITS: 16, MEDIUM_LIMITS: 24}
FULL_SHELF_LIFE_HOURS = 48

# Display labels used in dashboards and notifications.
RISK_CLASSES = LOW, MEDIUM, HIGH = ("LOW", "MEDIUM", "HIGH")
AT_RISK = "AT RISK"
WARNING = "WARNING"
SAFE = "SAFE"
REROUTE = "REROUTE RECOMMENDED"
CONSIDER = "CONSIDER REROUTE"
NO_ACTION = "NO ACTION"


@cache_expression
def exceeds_high_limits() -> Column:
    """Check whether temperature or humidity exceeds `HIGH_LIMITS`. The result is never null."""
    return HIGH_LIMITS.exceeded().eqNullSafe(True)


@cache_expression
def risk_class() -> Column:
    """Classify the reading's environmental risk as HIGH, MEDIUM or LOW."""
    return first_match(
        [(HIGH_LIMITS.exceeded(), HIGH), (MEDIUM_LIMITS.exceeded(), MEDIUM)], LOW
    )


@cache_expression
def shelf_life_hours() -> Column:
    """Return the hours until the cargo spoils if the reading's conditions persist."""
    cases = [(limits.exceeded(), hours) for limits, hours in SHELF_LIFE_HOURS.items()]
    return first_match(cases, FULL_SHELF_LIFE_HOURS)


def container_status(shelf_life: Column | str, travel_hours: Column | str) -> Column:
    """Return AT RISK if cargo spoils by arrival, WARNING if shelf life is short, otherwise SAFE.

    A container with a null travel time is never classified as AT RISK.
    """
    shelf_life = as_column(shelf_life)
    return (
        when(shelf_life <= as_column(travel_hours), AT_RISK)
        .when(shelf_life <= SHELF_LIFE_HOURS[HIGH_LIMITS], WARNING)
        .otherwise(SAFE)
    )


def premium_at_risk(
    status: Column | str, price: Column | str, premium: Column | str
) -> Column:
    """Return the quality premium at risk in dollars per kg, or 0 if the status is not AT RISK."""
    premium = as_column(premium)
    loss = when(
        (as_column(status) == AT_RISK) & (premium > 1), as_column(price) * (premium - 1)
    )
    return F.round(loss.otherwise(0), 2).cast("decimal(18,2)")


def reroute_recommendation(status: Column | str) -> Column:
    """Map a container status to a reroute recommendation for the dispatcher."""
    status = as_column(status)
    return first_match(
        [(status == AT_RISK, REROUTE), (status == WARNING, CONSIDER)], NO_ACTION
    )
