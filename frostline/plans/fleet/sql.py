"""DuckDB SQL queries that compute exact results for the dashboard tables."""

from frostline.plans.models.sql import ARBITRAGE_MARGIN, IS_HIGH, RISK_CLASS, SHELF_LIFE

LATEST_READINGS = """
SELECT DISTINCT ON (container_id) * EXCLUDE (ingested_at)
FROM raw_telemetry
WHERE container_id IS NOT NULL AND event_timestamp IS NOT NULL
ORDER BY event_timestamp DESC, commodity DESC NULLS LAST, origin DESC NULLS LAST,
    destination DESC NULLS LAST, temperature_c DESC NULLS LAST, humidity_pct DESC NULLS LAST,
    vibration_g DESC NULLS LAST
"""

# The outer query must alias the readings table as `t`.
IS_AT_RISK = f"""EXISTS (SELECT 1 FROM route_distances r
    WHERE r.origin = t.origin AND r.market = t.destination
        AND r.travel_time_hours >= {SHELF_LIFE})"""

LATEST_CONTAINER_STATUS = f"""
SELECT t.*, {SHELF_LIFE} AS time_to_spoilage_hours,
    (SELECT max(r.travel_time_hours) FROM route_distances r
        WHERE r.origin = t.origin AND r.market = t.destination) AS travel_time_hours,
    CASE WHEN {IS_AT_RISK} THEN 'AT RISK' WHEN {SHELF_LIFE} <= 16 THEN 'WARNING'
        ELSE 'SAFE' END AS container_status
FROM ({LATEST_READINGS}) t
"""

FLEET_RISK_ROLLUP = f"""
SELECT CASE grouping(commodity, destination) WHEN 0 THEN 'commodity_destination'
        WHEN 1 THEN 'commodity' WHEN 2 THEN 'destination' ELSE 'all' END AS grouping_level,
    commodity, destination, count(*) AS containers,
    count(*) FILTER (risk = 'HIGH') AS high_containers,
    count(*) FILTER (risk = 'MEDIUM') AS medium_containers,
    count(*) FILTER (risk = 'LOW') AS low_containers
FROM (SELECT *, {RISK_CLASS} AS risk FROM ({LATEST_READINGS}))
GROUP BY CUBE (commodity, destination)
HAVING count(*) > 0
"""

LANE_RISK_DAILY = f"""
SELECT event_timestamp::DATE AS event_date, origin, destination, count(*) AS readings,
    count(*) FILTER (at_risk) AS at_risk_readings,
    count(*) FILTER (NOT at_risk AND {SHELF_LIFE} <= 16) AS warning_readings,
    count(DISTINCT container_id) AS containers,
    count(DISTINCT container_id) FILTER (at_risk) AS at_risk_containers
FROM (SELECT *, {IS_AT_RISK} AS at_risk FROM raw_telemetry t)
GROUP BY 1, 2, 3
"""

MARGIN_OPPORTUNITY_DAILY = f"""
SELECT telemetry_at::DATE AS event_date, commodity, destination, count(*) AS readings,
    avg(arbitrage_margin_usd)::DOUBLE AS avg_margin_usd,
    count(*) FILTER (arbitrage_margin_usd > 0) AS reroute_readings,
    count(DISTINCT container_id) FILTER (arbitrage_margin_usd > 0) AS reroute_containers
FROM ({ARBITRAGE_MARGIN})
GROUP BY 1, 2, 3
"""

TOP_RISK_CONTAINERS = f"""
SELECT commodity,
    row_number() OVER (PARTITION BY commodity
        ORDER BY high_readings / readings DESC, readings DESC, container_id)::INT AS risk_rank,
    container_id, readings, high_readings, high_readings / readings AS high_share
FROM (
    SELECT commodity, container_id, count(*) AS readings,
        count(*) FILTER ({IS_HIGH}) AS high_readings
    FROM raw_telemetry
    WHERE commodity IS NOT NULL AND container_id IS NOT NULL
    GROUP BY 1, 2
)
WHERE readings >= 20 AND high_readings > 0
QUALIFY risk_rank <= 10
"""

EXACT_ACTIVE_CONTAINERS = """
WITH seen AS (
    SELECT destination, event_timestamp::DATE AS event_date, container_id, count(*) AS copies
    FROM raw_telemetry
    WHERE container_id IS NOT NULL AND destination IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT destination, event_date, sum(copies)::BIGINT AS readings, count(*) AS containers_day,
    (SELECT count(DISTINCT container_id) FROM seen w
        WHERE w.destination = d.destination
            AND w.event_date BETWEEN d.event_date - 6 AND d.event_date) AS containers_week
FROM seen d
GROUP BY destination, event_date
"""

CHATTY_CONTAINERS = """
SELECT ingest_date, container_id, count(*) AS estimated_readings,
    sum(count(*)) OVER (PARTITION BY ingest_date)::BIGINT AS day_readings
FROM (SELECT ingested_at::DATE AS ingest_date, container_id FROM raw_telemetry)
WHERE container_id IS NOT NULL AND ingest_date IS NOT NULL
GROUP BY ingest_date, container_id
QUALIFY estimated_readings * 1000 > day_readings
"""
