"""DuckDB reference queries for the alert jobs."""

from frostline.plans.models.sql import (
    ARBITRAGE_MARGIN,
    RECOMMENDATIONS_FROM_READINGS,
    REROUTE_RECOMMENDATIONS,
)

# Requires a relation named `readings`.
ALERTS_FROM_READINGS = f"""
SELECT row_number() OVER (ORDER BY reroute_recommendation DESC, container_id NULLS LAST)
    AS alert_number, *
FROM ({RECOMMENDATIONS_FROM_READINGS})
WHERE reroute_recommendation <> 'NO ACTION'
"""

REROUTE_ALERTS = f"WITH readings AS (FROM raw_telemetry) {ALERTS_FROM_READINGS}"

ALERT_DIGEST = f"""
SELECT alert_number::BIGINT AS alert_number,
    '[Cold Chain Alert] '
        || count(*) FILTER (reroute_recommendation = 'REROUTE RECOMMENDED') OVER ()
        || ' urgent reroute(s) - ' || count(*) OVER () || ' total recommendation(s)' AS subject,
    concat_ws(chr(10), 'Alert #' || alert_number, 'Container: ' || container_id,
        'Commodity: ' || commodity, 'Origin: ' || origin,
        'Current Destination: ' || current_destination,
        'Recommended Market: ' || alternative_market, 'Temperature: ' || temperature_c || ' C',
        'Humidity: ' || humidity_pct || ' %', 'Container Status: ' || container_status,
        'Distance: ' || distance_km || ' km', 'Travel Time: ' || travel_time_hours || ' hours',
        'Price/kg: ' || price_per_kg, 'Quality Premium: ' || quality_premium,
        'Recommendation: ' || reroute_recommendation, repeat('-', 45)) AS block
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'None') FROM ({REROUTE_ALERTS}))
"""

RECOMMENDATION_CHANGES = f"""
WITH earlier AS (
    WITH readings AS (FROM raw_telemetry WHERE ingested_at < TIMESTAMP '2025-03-22')
    {RECOMMENDATIONS_FROM_READINGS}
)
SELECT n.container_id,
    CASE WHEN o.reroute_recommendation IS NULL THEN 'new'
        WHEN o.reroute_recommendation <> n.reroute_recommendation THEN 'advice_changed'
        WHEN o.alternative_market <> n.alternative_market THEN 'market_changed' END AS change_type,
    o.alternative_market AS old_market, n.alternative_market AS new_market,
    o.reroute_recommendation AS old_recommendation, n.reroute_recommendation AS new_recommendation
FROM ({REROUTE_RECOMMENDATIONS}) n
LEFT JOIN earlier o ON o.container_id IS NOT DISTINCT FROM n.container_id
WHERE change_type IS NOT NULL
"""

ARBITRAGE_ALERTS = f"""
SELECT container_id, commodity, telemetry_at, arbitrage_margin_usd,
    '[ARBITRAGE ALERT] Container ' || coalesce(container_id, 'None')
        || ' is degrading! Rerouting to secondary market secures financial gain of $'
        || arbitrage_margin_usd || '/kg.' AS message
FROM ({ARBITRAGE_MARGIN})
WHERE container_health_status = 'HIGH_RISK' AND arbitrage_margin_usd > 0
"""

GATED_ALERTS = f"""
WITH readings AS (
    FROM raw_telemetry
    WHERE container_id IS NOT NULL AND commodity IS NOT NULL AND temperature_c IS NOT NULL
        AND humidity_pct IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT (SELECT count(*) FROM readings) AS readings, 0 AS failed_tests, 0::BIGINT AS violations,
    if(count(*) = 0, 'NO_ALERTS', 'SENT') AS status,
    count(*) FILTER (reroute_recommendation = 'REROUTE RECOMMENDED') AS urgent_alerts,
    count(*) AS total_alerts
FROM ({ALERTS_FROM_READINGS})
"""
