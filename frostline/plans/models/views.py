"""Spark SQL definitions of the models, since a catalog can only store a view as SQL text.

The queries use the same thresholds and labels as the DataFrame models and return the same rows.
`{namespace}` is a placeholder for the namespace of the input tables and upstream views.
"""

from collections.abc import Iterable

from frostline.functions import health, risk
from frostline.plans.models.margin import LIST_PRICES, SENSOR_DECIMALS
from frostline.plans.models.route import CANDIDATE_COLUMNS, RECOMMENDATION_COLUMNS
from frostline.sources.tables import READING_COLUMNS, SENSOR_COLUMNS, TEXT_COLUMNS


def _case_when(cases: Iterable[tuple[str, object]], default: object) -> str:
    def to_sql_literal(value: object) -> str:
        return f"'{value}'" if isinstance(value, str) else str(value)

    branches = " ".join(
        f"WHEN {condition} THEN {to_sql_literal(value)}" for condition, value in cases
    )
    return f"CASE {branches} ELSE {to_sql_literal(default)} END"


def _asc_nulls_last(*keys: str) -> str:
    return ", ".join(f"{key} NULLS LAST" for key in keys)


def _first_row_per_group(source: str, partition_by: str, order_by: str) -> str:
    """Build a top-1-per-group query in a form that lets Spark push the limit below the shuffle."""
    row_number = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place"
    )
    return f"SELECT * EXCEPT (place) FROM (SELECT *, {row_number} FROM {source}) WHERE place = 1"


_RISK_CLASS = _case_when(
    [(risk.HIGH_LIMITS.sql(), risk.HIGH), (risk.MEDIUM_LIMITS.sql(), risk.MEDIUM)],
    risk.LOW,
)
_SHELF_LIFE = _case_when(
    ((limits.sql(), hours) for limits, hours in risk.SHELF_LIFE_HOURS.items()),
    risk.FULL_SHELF_LIFE_HOURS,
)
_STATUS = _case_when(
    [
        (f"{_SHELF_LIFE} <= travel_time_hours", risk.AT_RISK),
        (risk.HIGH_LIMITS.sql(), risk.WARNING),
    ],
    risk.SAFE,
)
_AT_RISK = f"container_status = '{risk.AT_RISK}'"
_RECOMMENDATION = _case_when(
    [(_AT_RISK, risk.REROUTE), (f"container_status = '{risk.WARNING}'", risk.CONSIDER)],
    risk.NO_ACTION,
)
_HEALTH_LIMITS = {
    health.HIGH_RISK: f"temperature_c > {health.HIGH_RISK_TEMPERATURE_C} "
    f"OR humidity_pct > {health.HIGH_RISK_HUMIDITY_PCT}",
    health.MEDIUM_RISK: f"temperature_c > {health.MEDIUM_RISK_TEMPERATURE_C}",
}
_HEALTH = _case_when(
    ((limit, label) for label, limit in _HEALTH_LIMITS.items()), health.OPTIMAL
)
_SPOILAGE_RATE = _case_when(
    (
        (limit, health.HOURLY_SPOILAGE_RATES[label])
        for label, limit in _HEALTH_LIMITS.items()
    ),
    health.HOURLY_SPOILAGE_RATES[health.OPTIMAL],
)
_DECISION = _case_when(
    [("secondary_price_usd > payout", health.RECOMMEND_REROUTE)], health.MAINTAIN_ROUTE
)
_ROUNDED_SENSOR_COLUMNS = ", ".join(
    f"round({name}, {n}) AS {name}" for name, n in SENSOR_DECIMALS.items()
)
_LIST_PRICE_VALUES = ", ".join(
    f"('{name}', {primary}, {secondary})" for name, primary, secondary in LIST_PRICES
)

_DETOUR_COST = "if(urgent, travel_time_hours, distance_km)"
_LEG_ORDER = _asc_nulls_last(_DETOUR_COST, "market", "distance_km", "travel_time_hours")
_LATEST_READING_ORDER = f"event_timestamp DESC, {_asc_nulls_last('commodity', 'temperature_c', 'humidity_pct')}"
_READING_DEDUP_KEYS = f"container_id, origin, destination, {_SHELF_LIFE}"
_PRICE_SORT_KEY = "struct(price_per_kg IS NULL, price_per_kg, quality_premium IS NULL, quality_premium)"
_CANDIDATE_ORDER = _asc_nulls_last(
    _DETOUR_COST, "event_timestamp DESC", "alternative_market", *CANDIDATE_COLUMNS
)

ENVIRONMENTAL_RISK = f"""
SELECT *, {_RISK_CLASS} AS environmental_risk FROM {{namespace}}.raw_telemetry
"""

SPOILAGE_ASSESSMENT = f"""
SELECT *, CAST(
    round(if({_AT_RISK} AND quality_premium > 1, price_per_kg * (quality_premium - 1), 0), 2)
    AS DECIMAL(18, 2)) AS spoilage_arbitrage_value
FROM (
    SELECT {", ".join(f"t.{name}" for name in READING_COLUMNS)}, environmental_risk, price.market,
        price_per_kg, quality_premium, distance_km, travel_time_hours,
        {_SHELF_LIFE} AS time_to_spoilage_hours, {_STATUS} AS container_status
    FROM {{namespace}}.environmental_risk t
    LEFT JOIN {{namespace}}.market_prices price
        ON price.commodity = t.commodity AND price.market = t.destination
    LEFT JOIN {{namespace}}.route_distances lane
        ON lane.origin = t.origin AND lane.market = t.destination
)
"""

# As in the DataFrame model, deduplicate readings first, then join only each origin's top two legs.
# Grouping the quotes proves the join key is unique, so Spark drops the join unless a price is read.
REROUTE_RECOMMENDATIONS = f"""
WITH deciding AS (
    {_first_row_per_group("{namespace}.raw_telemetry", _READING_DEDUP_KEYS, _LATEST_READING_ORDER)}
), assessed AS (
    SELECT t.*, {_STATUS} AS container_status
    FROM deciding t
    LEFT JOIN {{namespace}}.route_distances lane
        ON lane.origin = t.origin AND lane.market = t.destination
), legs AS (
    SELECT *, explode(array(true, false)) AS urgent
    FROM {{namespace}}.route_distances
    WHERE market IS NOT NULL
), ranked_legs AS (
    SELECT *, row_number() OVER (PARTITION BY origin, urgent ORDER BY {_LEG_ORDER}) AS choice
    FROM ({_first_row_per_group("legs", "origin, urgent, market", _LEG_ORDER)})
), candidates AS (
    SELECT t.*, destination AS current_destination, market AS alternative_market, urgent,
        distance_km, travel_time_hours
    FROM assessed t
    JOIN ranked_legs leg ON leg.origin = t.origin AND urgent = ({_AT_RISK})
    WHERE choice <= 2 AND market <> destination
), quotes AS (
    SELECT commodity, market AS alternative_market, min(price_per_kg) AS price_per_kg,
        min_by(quality_premium, {_PRICE_SORT_KEY}) AS quality_premium
    FROM {{namespace}}.market_prices
    GROUP BY commodity, market
)
SELECT {", ".join(RECOMMENDATION_COLUMNS[:-1])}, {_RECOMMENDATION} AS reroute_recommendation
FROM ({_first_row_per_group("candidates", "container_id", _CANDIDATE_ORDER)})
LEFT JOIN quotes USING (commodity, alternative_market)
"""

NORMALIZED_TELEMETRY = f"""
SELECT upper(container_id) AS container_id, commodity, origin, destination, {_ROUNDED_SENSOR_COLUMNS},
    event_timestamp AS telemetry_at, ingested_at
FROM {{namespace}}.raw_telemetry
"""

PRICE_BOOK = f"""
SELECT commodity, CAST(first_price AS DECIMAL(10, 2)) AS primary_price_usd,
    CAST(second_price AS DECIMAL(10, 2)) AS secondary_price_usd, current_date() AS effective_date
FROM VALUES {_LIST_PRICE_VALUES} AS listed(commodity, first_price, second_price)
"""

SPOILAGE_RISK = f"""
SELECT {", ".join(TEXT_COLUMNS + SENSOR_COLUMNS)}, telemetry_at,
    CAST({_SPOILAGE_RATE} AS DECIMAL(3, 2)) AS hourly_spoilage_rate,
    {_HEALTH} AS container_health_status
FROM {{namespace}}.normalized_telemetry
"""

ARBITRAGE_MARGIN = f"""
SELECT {", ".join(TEXT_COLUMNS)}, telemetry_at, container_health_status, primary_price_usd,
    secondary_price_usd, CAST(round(payout, 2) AS DECIMAL(10, 2)) AS expected_primary_payout_usd,
    CAST(round(secondary_price_usd - payout, 2) AS DECIMAL(10, 2)) AS arbitrage_margin_usd,
    {_DECISION} AS decision_action
FROM (
    SELECT *, primary_price_usd * (1 - hourly_spoilage_rate) AS payout
    FROM {{namespace}}.spoilage_risk JOIN {{namespace}}.price_book USING (commodity)
)
"""

# View definitions by name, in dependency order.
MODEL_VIEWS = {
    "environmental_risk": ENVIRONMENTAL_RISK,
    "spoilage_assessment": SPOILAGE_ASSESSMENT,
    "reroute_recommendations": REROUTE_RECOMMENDATIONS,
    "normalized_telemetry": NORMALIZED_TELEMETRY,
    "price_book": PRICE_BOOK,
    "spoilage_risk": SPOILAGE_RISK,
    "arbitrage_margin": ARBITRAGE_MARGIN,
}
