"""DuckDB SQL equivalents of the routing jobs.

`next_stop` is omitted because it is ambiguous when paths tie.
"""

from frostline.plans.fleet.sql import (
    IS_AT_RISK,
    LATEST_CONTAINER_STATUS,
    LATEST_READINGS,
)
from frostline.plans.models.sql import DATED_RECOMMENDATIONS_FROM_READINGS, SHELF_LIFE

ALTERNATIVE_MARKETS = """
SELECT l.container_id, l.commodity, l.origin, l.destination AS current_destination,
    r.market AS alternative_market, distance_km, travel_time_hours, price_per_kg, quality_premium,
    if(distance_km IS NULL, NULL, dense_rank() OVER (same_load ORDER BY distance_km))::INT
        AS distance_rank,
    if(travel_time_hours IS NULL, NULL,
        dense_rank() OVER (same_load ORDER BY travel_time_hours))::INT AS time_rank
FROM (SELECT DISTINCT container_id, commodity, origin, destination FROM raw_telemetry) l
JOIN route_distances r ON r.origin = l.origin AND r.market <> l.destination
LEFT JOIN market_prices p ON p.commodity = l.commodity AND p.market = r.market
WINDOW same_load AS (PARTITION BY l.container_id, l.commodity, l.origin, l.destination)
"""

REROUTE_FROM_LATEST_READING = (
    f"WITH readings AS ({LATEST_READINGS}) {DATED_RECOMMENDATIONS_FROM_READINGS}"
)

CONTAINERS_AT_RISK = f"""
SELECT container_id, commodity, origin, destination, time_to_spoilage_hours
FROM ({LATEST_CONTAINER_STATUS})
WHERE container_status = 'AT RISK'
"""

REACHABLE_OFFERS = f"""
SELECT c.container_id, r.market, r.travel_time_hours,
    (price_per_kg * quality_premium)::DECIMAL(21, 4) AS value_per_kg
FROM ({CONTAINERS_AT_RISK}) c
JOIN route_distances r ON r.origin = c.origin AND r.market <> c.destination
    AND r.travel_time_hours < c.time_to_spoilage_hours
JOIN market_prices p ON p.commodity = c.commodity AND p.market = r.market
WHERE value_per_kg IS NOT NULL
"""

BEST_REACHABLE_MARKET = f"""
SELECT c.*, market AS best_market, travel_time_hours, value_per_kg
FROM ({CONTAINERS_AT_RISK}) c LEFT JOIN (
    SELECT DISTINCT ON (container_id) *
    FROM ({REACHABLE_OFFERS})
    ORDER BY value_per_kg DESC, travel_time_hours, market
) USING (container_id)
"""

STRANDED_CONTAINERS = f"""
SELECT container_id, origin, destination, count(*) FILTER (at_risk) AS at_risk_readings,
    count(*) FILTER (NOT at_risk) AS warning_readings, min(shelf_life) AS min_shelf_life_hours,
    max(event_timestamp) AS last_event_at
FROM (SELECT *, {IS_AT_RISK} AS at_risk, {SHELF_LIFE} AS shelf_life FROM raw_telemetry t) s
WHERE container_id IS NOT NULL AND (at_risk OR shelf_life <= 16) AND NOT EXISTS (
    SELECT 1 FROM route_distances r WHERE r.origin = s.origin AND r.market <> s.destination)
GROUP BY 1, 2, 3
"""

FASTEST_TRAVEL_TIMES = """
WITH RECURSIVE legs AS (
    SELECT origin, market, min(travel_time_hours) AS hours
    FROM route_distances
    WHERE origin <> market AND travel_time_hours >= 0
    GROUP BY ALL
), chains(origin, market, hours, improved) AS (
    SELECT origin, market, hours, true FROM legs
    UNION ALL
    SELECT origin, market, min(hours), min(hours) IS DISTINCT FROM min(hours) FILTER (known)
    FROM (
        SELECT origin, market, hours, true AS known FROM chains
        UNION ALL
        SELECT c.origin, l.market, c.hours + l.hours, false
        FROM chains c JOIN legs l ON l.origin = c.market AND l.market <> c.origin
    )
    WHERE EXISTS (SELECT 1 FROM chains WHERE improved)
    GROUP BY origin, market
)
SELECT origin, market, min(chains.hours) AS travel_time_hours, min(legs.hours) AS direct_hours
FROM chains LEFT JOIN legs USING (origin, market)
GROUP BY origin, market
"""

MULTI_HOP_REROUTE = f"""
WITH at_risk AS ({CONTAINERS_AT_RISK}), reached AS (
    SELECT container_id, commodity, f.market, f.travel_time_hours
    FROM at_risk c JOIN ({FASTEST_TRAVEL_TIMES}) f ON f.origin = c.origin
        AND f.market <> c.destination AND f.travel_time_hours < c.time_to_spoilage_hours
)
SELECT c.container_id,
    (SELECT count(*) FROM reached r WHERE r.container_id = c.container_id) AS reachable_markets,
    market AS best_market, price_per_kg, travel_time_hours
FROM at_risk c LEFT JOIN (
    SELECT DISTINCT ON (container_id) *
    FROM reached JOIN market_prices USING (commodity, market)
    WHERE price_per_kg IS NOT NULL
    ORDER BY price_per_kg DESC, travel_time_hours, market
) USING (container_id)
"""
