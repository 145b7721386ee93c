"""DuckDB SQL implementations of the models, written for clarity rather than for scale."""

SHELF_LIFE = """CASE WHEN temperature_c > 15 OR humidity_pct > 95 THEN 8
    WHEN temperature_c > 12 OR humidity_pct > 90 THEN 16
    WHEN temperature_c > 10 OR humidity_pct > 85 THEN 24 ELSE 48 END"""

RISK_CLASS = """CASE WHEN temperature_c > 12 OR humidity_pct > 90 THEN 'HIGH'
    WHEN temperature_c > 10 OR humidity_pct > 85 THEN 'MEDIUM' ELSE 'LOW' END"""

IS_HIGH = "coalesce(temperature_c > 12 OR humidity_pct > 90, false)"

ROUNDED_TEMPERATURE = "round(temperature_c::VARCHAR::DECIMAL(38, 20), 2)"
ROUNDED_HUMIDITY = "round(humidity_pct::VARCHAR::DECIMAL(38, 20), 2)"
ROUNDED_VIBRATION = "round(vibration_g::VARCHAR::DECIMAL(38, 20), 3)"

HEALTH = f"""CASE WHEN {ROUNDED_TEMPERATURE} > 12 OR {ROUNDED_HUMIDITY} > 85 THEN 'HIGH_RISK'
    WHEN {ROUNDED_TEMPERATURE} > 8 THEN 'MEDIUM_RISK' ELSE 'OPTIMAL' END"""

HEALTH_SEVERITY_ORDER = "['OPTIMAL', 'MEDIUM_RISK', 'HIGH_RISK']"
WORST_HEALTH = (
    f"{HEALTH_SEVERITY_ORDER}[max(list_position({HEALTH_SEVERITY_ORDER}, {HEALTH}))]"
)

PRICE_BOOK = """
SELECT commodity, first_price::DECIMAL(10, 2) AS primary_price_usd,
    second_price::DECIMAL(10, 2) AS secondary_price_usd
FROM (VALUES ('Avocado', 4.50, 3.80), ('Mango', 3.20, 2.70), ('Banana', 1.80, 1.40),
    ('Tomato', 2.10, 1.60)) AS listed(commodity, first_price, second_price)
"""

ENVIRONMENTAL_RISK = f"SELECT *, {RISK_CLASS} AS environmental_risk FROM raw_telemetry"

SPOILAGE_ASSESSMENT = f"""
SELECT t.* EXCLUDE (ingested_at), p.market, p.price_per_kg, p.quality_premium, r.distance_km,
    r.travel_time_hours, {SHELF_LIFE} AS time_to_spoilage_hours,
    CASE WHEN time_to_spoilage_hours <= r.travel_time_hours THEN 'AT RISK'
        WHEN environmental_risk = 'HIGH' THEN 'WARNING' ELSE 'SAFE' END AS container_status,
    CASE WHEN container_status = 'AT RISK' AND p.quality_premium > 1
        THEN round(p.price_per_kg * (p.quality_premium - 1), 2) ELSE 0
    END::DECIMAL(18, 2) AS spoilage_arbitrage_value
FROM ({ENVIRONMENTAL_RISK}) t
LEFT JOIN market_prices p ON p.commodity = t.commodity AND p.market = t.destination
LEFT JOIN route_distances r ON r.origin = t.origin AND r.market = t.destination
"""

# Requires a relation named `readings`. Enumerates all candidates, then selects one per container.
DATED_RECOMMENDATIONS_FROM_READINGS = f"""
SELECT * FROM (
    SELECT t.container_id, t.commodity, t.origin, t.destination AS current_destination,
        other.market AS alternative_market, t.temperature_c, t.humidity_pct,
        CASE WHEN {SHELF_LIFE} <= lane.travel_time_hours THEN 'AT RISK'
            WHEN {SHELF_LIFE} <= 16 THEN 'WARNING' ELSE 'SAFE' END AS container_status,
        other.distance_km, other.travel_time_hours, p.price_per_kg, p.quality_premium,
        CASE container_status WHEN 'AT RISK' THEN 'REROUTE RECOMMENDED'
            WHEN 'WARNING' THEN 'CONSIDER REROUTE' ELSE 'NO ACTION' END AS reroute_recommendation,
        t.event_timestamp
    FROM readings t
    LEFT JOIN route_distances lane ON lane.origin = t.origin AND lane.market = t.destination
    JOIN route_distances other ON other.origin = t.origin AND other.market <> t.destination
    LEFT JOIN market_prices p ON p.commodity = t.commodity AND p.market = other.market
)
QUALIFY row_number() OVER (
    PARTITION BY container_id
    ORDER BY if(container_status = 'AT RISK', travel_time_hours, distance_km),
        event_timestamp DESC NULLS LAST, alternative_market, commodity, origin,
        current_destination, temperature_c, humidity_pct, container_status, distance_km,
        travel_time_hours, price_per_kg, quality_premium
) = 1
"""

RECOMMENDATIONS_FROM_READINGS = (
    f"SELECT * EXCLUDE (event_timestamp) FROM ({DATED_RECOMMENDATIONS_FROM_READINGS})"
)

REROUTE_RECOMMENDATIONS = (
    f"WITH readings AS (FROM raw_telemetry) {RECOMMENDATIONS_FROM_READINGS}"
)

NORMALIZED_TELEMETRY = f"""
SELECT upper(container_id) AS container_id, commodity, origin, destination,
    {ROUNDED_TEMPERATURE}::DOUBLE AS temperature_c, {ROUNDED_HUMIDITY}::DOUBLE AS humidity_pct,
    {ROUNDED_VIBRATION}::DOUBLE AS vibration_g, event_timestamp AS telemetry_at, ingested_at
FROM raw_telemetry
"""

SPOILAGE_RISK = f"""
SELECT * EXCLUDE (ingested_at, health),
    CASE health WHEN 'HIGH_RISK' THEN 0.18 WHEN 'MEDIUM_RISK' THEN 0.08 ELSE 0.02
    END::DECIMAL(3, 2) AS hourly_spoilage_rate,
    health AS container_health_status
FROM (SELECT *, {HEALTH} AS health FROM ({NORMALIZED_TELEMETRY}))
"""

ARBITRAGE_MARGIN = f"""
SELECT container_id, commodity, origin, destination, telemetry_at, container_health_status,
    primary_price_usd, secondary_price_usd,
    round(payout, 2)::DECIMAL(10, 2) AS expected_primary_payout_usd,
    round(secondary_price_usd - payout, 2)::DECIMAL(10, 2) AS arbitrage_margin_usd,
    if(secondary_price_usd > payout, 'RECOMMEND_REROUTE', 'MAINTAIN_ROUTE') AS decision_action
FROM (
    SELECT *, primary_price_usd * (1 - hourly_spoilage_rate) AS payout
    FROM ({SPOILAGE_RISK}) JOIN ({PRICE_BOOK}) USING (commodity)
)
"""

QUALITY_REPORT = f"""
WITH cells AS (
    SELECT 'environmental_risk' AS model_name,
        unnest(['container_id', 'commodity', 'temperature_c', 'humidity_pct', 'event_timestamp',
            'environmental_risk']) AS column_name,
        unnest([container_id, commodity, temperature_c::VARCHAR, humidity_pct::VARCHAR,
            event_timestamp::VARCHAR, environmental_risk]) AS cell
    FROM ({ENVIRONMENTAL_RISK})
    UNION ALL
    SELECT 'spoilage_risk', unnest(['container_id', 'telemetry_at', 'container_health_status']),
        unnest([container_id, telemetry_at::VARCHAR, container_health_status])
    FROM ({SPOILAGE_RISK})
    UNION ALL
    SELECT 'arbitrage_margin', 'container_id', container_id FROM ({ARBITRAGE_MARGIN})
), tests(model_name, column_name, test_name, accepted) AS (VALUES
    ('environmental_risk', 'container_id', 'not_null', NULL),
    ('environmental_risk', 'commodity', 'not_null', NULL),
    ('environmental_risk', 'temperature_c', 'not_null', NULL),
    ('environmental_risk', 'humidity_pct', 'not_null', NULL),
    ('environmental_risk', 'event_timestamp', 'not_null', NULL),
    ('environmental_risk', 'environmental_risk', 'not_null', NULL),
    ('environmental_risk', 'environmental_risk', 'accepted_values', ['LOW', 'MEDIUM', 'HIGH']),
    ('spoilage_risk', 'container_id', 'not_null', NULL),
    ('spoilage_risk', 'telemetry_at', 'not_null', NULL),
    ('spoilage_risk', 'container_health_status', 'accepted_values', {HEALTH_SEVERITY_ORDER}),
    ('arbitrage_margin', 'container_id', 'not_null', NULL)
)
SELECT t.model_name, t.column_name, t.test_name,
    count(c.model_name) FILTER (if(accepted IS NULL, cell IS NULL, cell NOT IN accepted))
        AS failures,
    failures = 0 AS passed
FROM tests t LEFT JOIN cells c ON c.model_name = t.model_name AND c.column_name = t.column_name
GROUP BY t.model_name, t.column_name, t.test_name
"""

QUALITY_QUARANTINE = """
SELECT *, concat_ws(',', if(container_id IS NULL, 'container_id', NULL),
    if(commodity IS NULL, 'commodity', NULL), if(temperature_c IS NULL, 'temperature_c', NULL),
    if(humidity_pct IS NULL, 'humidity_pct', NULL),
    if(event_timestamp IS NULL, 'event_timestamp', NULL)) AS failed_columns
FROM raw_telemetry
WHERE failed_columns <> ''
"""

CONTAINER_SUMMARY = """
SELECT container_id, commodity, max(event_timestamp) AS last_telemetry_at,
    avg(temperature_c) AS avg_temp_c, avg(humidity_pct) AS avg_humidity_pct
FROM raw_telemetry
GROUP BY ALL
"""

CONTAINER_SUMMARY_REFRESH = """
SELECT container_id, commodity, max(event_timestamp) AS last_telemetry_at,
    avg(temperature_c) AS avg_temp_c, avg(humidity_pct) AS avg_humidity_pct,
    CASE count(*) FILTER (ingested_at < TIMESTAMP '2025-03-22')
        WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END AS change_type
FROM raw_telemetry
GROUP BY container_id, commodity
"""

MODEL_COUNTS = f"""
SELECT model_name, label, count(*) AS row_count, count(DISTINCT container_id) AS containers
FROM (
    SELECT 'environmental_risk' AS model_name, environmental_risk AS label, container_id
    FROM ({ENVIRONMENTAL_RISK})
    UNION ALL
    SELECT 'spoilage_assessment', container_status, container_id FROM ({SPOILAGE_ASSESSMENT})
    UNION ALL
    SELECT 'reroute_recommendations', reroute_recommendation, container_id
    FROM ({REROUTE_RECOMMENDATIONS})
    UNION ALL
    SELECT 'normalized_telemetry', NULL, container_id FROM ({NORMALIZED_TELEMETRY})
    UNION ALL
    SELECT 'spoilage_risk', container_health_status, container_id FROM ({SPOILAGE_RISK})
    UNION ALL
    SELECT 'arbitrage_margin', decision_action, container_id FROM ({ARBITRAGE_MARGIN})
    UNION ALL
    SELECT 'container_summary', NULL, container_id FROM ({CONTAINER_SUMMARY})
)
GROUP BY ALL
"""
