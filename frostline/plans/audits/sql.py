"""DuckDB reference queries for the audit jobs."""

from frostline.plans.models.sql import (
    DATED_RECOMMENDATIONS_FROM_READINGS,
    HEALTH,
    PRICE_BOOK,
    RISK_CLASS,
    SHELF_LIFE,
)

PRICE_BOOK_COVERAGE = f"""
SELECT commodity, primary_price_usd, secondary_price_usd,
    if(primary_price_usd IS NULL, NULL, DATE '2025-03-31') AS effective_date,
    count(present) AS readings, count(DISTINCT upper(container_id)) AS containers
FROM ({PRICE_BOOK}) FULL JOIN (SELECT *, 1 AS present FROM raw_telemetry) USING (commodity)
GROUP BY ALL
"""

LOOKUP_GAPS = """
WITH lookups AS (
    SELECT 'route' AS lookup, origin AS lookup_key, destination, container_id, event_timestamp,
        (SELECT [count(*), count(travel_time_hours)] FROM route_distances r
            WHERE r.origin = t.origin AND r.market = t.destination) AS found
    FROM raw_telemetry t
    UNION ALL
    SELECT 'price', commodity, destination, container_id, event_timestamp,
        (SELECT [count(*), count(price_per_kg)] FROM market_prices p
            WHERE p.commodity = t.commodity AND p.market = t.destination)
    FROM raw_telemetry t
)
SELECT lookup, lookup_key, destination, if(found[1] > 0, 'no_value', 'no_row') AS problem,
    count(*) AS readings, count(DISTINCT container_id) AS containers,
    max(event_timestamp) AS last_event_at
FROM lookups
WHERE coalesce(found[2], 0) = 0
GROUP BY ALL
"""

DUPLICATE_LOOKUP_KEYS = """
SELECT 'route_distances' AS source_table, origin AS lookup_key, market, count(*) AS row_count,
    count(DISTINCT [distance_km, travel_time_hours]) AS variants,
    (SELECT count(*) FROM raw_telemetry t
        WHERE t.origin = r.origin AND t.destination = r.market) AS readings
FROM route_distances r
WHERE origin IS NOT NULL AND market IS NOT NULL
GROUP BY origin, market
HAVING count(*) > 1
UNION ALL
SELECT 'market_prices', commodity, market, count(*),
    count(DISTINCT [price_per_kg, quality_premium]),
    (SELECT count(*) FROM raw_telemetry t
        WHERE t.commodity = p.commodity AND t.destination = p.market)
FROM market_prices p
WHERE commodity IS NOT NULL AND market IS NOT NULL
GROUP BY commodity, market
HAVING count(*) > 1
"""

RISK_MODEL_AGREEMENT = f"""
SELECT commodity, risk AS environmental_risk, health AS container_health_status,
    count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY commodity) AS share,
    (risk, health) IN (('HIGH', 'HIGH_RISK'), ('MEDIUM', 'MEDIUM_RISK'), ('LOW', 'OPTIMAL'))
        AS agrees
FROM (SELECT commodity, {RISK_CLASS} AS risk, {HEALTH} AS health FROM raw_telemetry)
GROUP BY commodity, risk, health
"""

CONTAINER_ID_VARIANTS = """
WITH spelled AS (
    SELECT container_id, upper(trim(container_id, ' ')) AS canonical_id, count(*) AS readings,
        min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
    FROM raw_telemetry
    WHERE container_id IS NOT NULL
    GROUP BY container_id
)
SELECT container_id, canonical_id, spellings, readings, first_event_at, last_event_at,
    container_id = main_id AS is_main
FROM spelled JOIN (
    SELECT canonical_id, count(*) AS spellings,
        first(container_id ORDER BY readings DESC, container_id) AS main_id
    FROM spelled
    GROUP BY canonical_id
) USING (canonical_id)
WHERE spellings > 1
"""

REROUTE_ALERT_AUDIT = f"""
WITH readings AS (FROM raw_telemetry)
SELECT * EXCLUDE (price_per_kg),
    concat_ws(',', if(reading_age_hours > time_to_spoilage_hours, 'stale', NULL),
        if(reading_age_hours >= 0, NULL, 'undated'),
        if(travel_time_hours IS NULL, 'untimed', NULL),
        if(travel_time_hours >= time_to_spoilage_hours, 'too_slow', NULL),
        if(price_per_kg IS NULL, 'unpriced', NULL)) AS doubts
FROM (
    SELECT container_id, reroute_recommendation, alternative_market,
        (epoch_us((SELECT max(ingested_at) FROM readings)) - epoch_us(event_timestamp)) / 3.6e9
            AS reading_age_hours,
        {SHELF_LIFE} AS time_to_spoilage_hours, travel_time_hours, price_per_kg
    FROM ({DATED_RECOMMENDATIONS_FROM_READINGS}) a
)
WHERE reroute_recommendation <> 'NO ACTION' AND doubts <> ''
"""
