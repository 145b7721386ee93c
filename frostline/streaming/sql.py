"""DuckDB reference queries for each stream's expected output after all input is processed."""

from frostline.plans.alerts.sql import ARBITRAGE_ALERTS
from frostline.plans.ingest.sql import DECODED_MESSAGES, READING_SELECT_LIST
from frostline.plans.models.sql import (
    CONTAINER_SUMMARY,
    HEALTH,
    IS_HIGH,
    RECOMMENDATIONS_FROM_READINGS,
    SHELF_LIFE,
)

MESSAGE_OUTCOMES = f"""
WITH decoded AS ({DECODED_MESSAGES})
SELECT message_id, outcome, {READING_SELECT_LIST} FROM decoded WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT message_id, outcome, payload AS corrupted_event FROM decoded WHERE outcome <> 'loaded'
"""

RECOMMENDATIONS_WITH_MESSAGES = f"""
WITH readings AS (
    SELECT {READING_SELECT_LIST} FROM raw_telemetry
    UNION ALL
    SELECT {READING_SELECT_LIST} FROM ({DECODED_MESSAGES}) WHERE outcome = 'loaded'
)
{RECOMMENDATIONS_FROM_READINGS}
"""

HOURLY_REJECT_RATE = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (reason = 'malformed') AS malformed,
    count(*) FILTER (reason = 'missing_fields') AS missing_fields,
    count(*) FILTER (reason = 'out_of_bounds') AS out_of_bounds,
    (malformed + missing_fields + out_of_bounds) / messages AS reject_share
FROM ({DECODED_MESSAGES})
GROUP BY 1
"""

AT_RISK_READINGS = f"""
SELECT *, travel_time_hours - time_to_spoilage_hours AS shortfall_hours
FROM (
    SELECT t.* EXCLUDE (vibration_g, ingested_at), {SHELF_LIFE} AS time_to_spoilage_hours,
        (SELECT max(r.travel_time_hours) FROM route_distances r
            WHERE r.origin = t.origin AND r.market = t.destination) AS travel_time_hours
    FROM raw_telemetry t
)
WHERE shortfall_hours >= 0
"""

DISTINCT_READINGS = f"SELECT DISTINCT {READING_SELECT_LIST} FROM raw_telemetry"

SILENT_CONTAINERS = f"""
WITH heard AS (FROM raw_telemetry WHERE container_id IS NOT NULL AND ingested_at IS NOT NULL)
SELECT container_id, ingested_at AS last_heard_at,
    (epoch_us((SELECT max(ingested_at) FROM heard)) - epoch_us(ingested_at)) / 6e7
        AS silent_minutes,
    bool_or({IS_HIGH}) AS last_was_high
FROM (FROM heard QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY container_id))
WHERE ingested_at + INTERVAL 2 HOUR < (SELECT max(ingested_at) FROM heard)
GROUP BY container_id, ingested_at
"""

MARKET_RISK_WINDOWS = f"""
SELECT destination, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS readings, count(*) FILTER ({IS_HIGH}) AS high_readings,
    high_readings / readings AS high_share, max(temperature_c) AS max_temp_c
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM raw_telemetry
    WHERE destination IS NOT NULL AND event_timestamp IS NOT NULL
)
GROUP BY destination, window_start
"""

HIGH_RISK_INCIDENTS = f"""
WITH marked AS (
    SELECT upper(container_id) AS id, event_timestamp AS t, temperature_c,
        t > lag(t) OVER (PARTITION BY id ORDER BY t) + INTERVAL 60 MINUTE AS starts
    FROM raw_telemetry
    WHERE container_id IS NOT NULL AND event_timestamp IS NOT NULL AND {HEALTH} = 'HIGH_RISK'
)
SELECT id AS container_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS readings,
    max(temperature_c) AS peak_temp_c
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY t) AS incident FROM marked)
GROUP BY id, incident
"""

HIGH_RISK_LIVE_QUOTES = f"""
SELECT t.*, count(DISTINCT update_id) AS quotes, min(price_per_kg) AS low_price,
    max(price_per_kg) AS high_price
FROM (
    SELECT DISTINCT container_id, commodity, destination, event_timestamp
    FROM raw_telemetry
    WHERE container_id IS NOT NULL AND commodity IS NOT NULL AND destination IS NOT NULL
        AND event_timestamp IS NOT NULL AND {HEALTH} = 'HIGH_RISK'
) t LEFT JOIN (FROM price_updates WHERE price_per_kg IS NOT NULL AND withdrawn IS NOT TRUE) q
    ON q.commodity = t.commodity AND q.market = t.destination
    AND q.effective_at BETWEEN t.event_timestamp - INTERVAL 60 MINUTE AND t.event_timestamp
GROUP BY ALL
"""

RECOVERED_DEAD_LETTERS = f"""
SELECT message_id, outcome AS cause,
    if(json_type(event, 'container_id') = 'VARCHAR', container_id, NULL) AS container_id,
    if(outcome = 'missing_fields', array_to_string(absent, ','), NULL) AS absent_keys,
    CASE WHEN NOT recovered THEN 'kept' WHEN message_id = first_id THEN 'replayed'
        ELSE 'duplicate' END AS status,
    if(recovered, temperature_c, NULL) AS temperature_c,
    if(recovered, event_timestamp, NULL) AS event_timestamp
FROM (
    SELECT *, (len(absent) = 0 AND believable AND fits) IS TRUE AS recovered,
        min(message_id) OVER (PARTITION BY recovered, {READING_SELECT_LIST}) AS first_id
    FROM ({DECODED_MESSAGES})
    WHERE outcome <> 'loaded'
)
"""

SUMMARY_WITH_ALERTS = f"""
WITH raw_telemetry AS (
    SELECT {READING_SELECT_LIST}, received_at AS ingested_at FROM ({DECODED_MESSAGES}) WHERE outcome = 'loaded'
), logged AS ({ARBITRAGE_ALERTS})
SELECT s.*, count(message) AS alerts, min(telemetry_at) AS first_alert_at,
    max(telemetry_at) AS last_alert_at
FROM ({CONTAINER_SUMMARY}) s LEFT JOIN logged a
    ON a.commodity = s.commodity AND a.container_id IS NOT DISTINCT FROM upper(s.container_id)
GROUP BY ALL
"""
