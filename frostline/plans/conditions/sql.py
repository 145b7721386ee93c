"""DuckDB SQL equivalents of the time-series jobs, using plain window functions and self-joins."""

from frostline.plans.models.sql import IS_HIGH, WORST_HEALTH

TEMPERATURE_POINTS = """
SELECT container_id, event_timestamp AS t, max(temperature_c) AS temperature_c
FROM raw_telemetry
WHERE container_id IS NOT NULL AND event_timestamp IS NOT NULL AND temperature_c IS NOT NULL
GROUP BY 1, 2
"""

CONTAINER_TIME_WINDOW = "(PARTITION BY container_id ORDER BY t)"

HOURLY_CONTAINER_CONDITIONS = """
SELECT container_id, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS readings,
    min(temperature_c) AS min_temp_c, avg(temperature_c) AS avg_temp_c,
    max(temperature_c) AS max_temp_c, avg(humidity_pct) AS avg_humidity_pct,
    max(vibration_g) AS max_vibration_g
FROM raw_telemetry
WHERE container_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2
"""

TEMPERATURE_EXCURSIONS = f"""
WITH marked AS (
    SELECT *, temperature_c <= 12 OR t > lag(t) OVER {CONTAINER_TIME_WINDOW} + INTERVAL 60 MINUTE AS breaks
    FROM ({TEMPERATURE_POINTS})
)
SELECT container_id, min(t) AS started_at, max(t) AS ended_at,
    (epoch_us(max(t)) - epoch_us(min(t))) / 6e7 AS duration_minutes, count(*) AS points,
    max(temperature_c) AS peak_temp_c
FROM (SELECT *, count(*) FILTER (breaks) OVER {CONTAINER_TIME_WINDOW} AS spell FROM marked)
WHERE temperature_c > 12
GROUP BY container_id, spell
"""

STUCK_SENSOR_RUNS = f"""
SELECT container_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS points, temperature_c
FROM (
    SELECT *, row_number() OVER {CONTAINER_TIME_WINDOW}
        - row_number() OVER (PARTITION BY container_id, temperature_c ORDER BY t) AS island
    FROM ({TEMPERATURE_POINTS})
)
GROUP BY container_id, temperature_c, island
HAVING count(*) >= 6
"""

HEALTH_STATUS_CHANGES = f"""
WITH instants AS (
    SELECT upper(container_id) AS container_id, event_timestamp AS t, {WORST_HEALTH} AS health
    FROM raw_telemetry
    WHERE container_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY 1, 2
), numbered AS (
    SELECT *, lag(health) OVER {CONTAINER_TIME_WINDOW} AS previous_status, row_number() OVER {CONTAINER_TIME_WINDOW} AS place,
        count(*) OVER (PARTITION BY container_id) + 1 AS beyond
    FROM instants
)
SELECT container_id, t AS changed_at, health AS container_health_status, previous_status,
    lead(t) OVER {CONTAINER_TIME_WINDOW} AS valid_to,
    coalesce(lead(place) OVER {CONTAINER_TIME_WINDOW}, beyond) - place AS instants
FROM numbered
WHERE health IS DISTINCT FROM previous_status
"""

SENSOR_SILENCES = """
SELECT container_id, origin, destination, t AS silent_from, lead(t) OVER lane AS silent_to,
    (epoch_us(silent_to) - epoch_us(t)) / 6e7 AS silent_minutes, warmest AS temp_before_c,
    lead(warmest) OVER lane AS temp_after_c
FROM (
    SELECT container_id, origin, destination, event_timestamp AS t, max(temperature_c) AS warmest
    FROM raw_telemetry
    WHERE container_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
        AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
WINDOW lane AS (PARTITION BY container_id, origin, destination ORDER BY t)
QUALIFY silent_minutes > 60
"""

CONTAINER_TRIPS = f"""
WITH marked AS (
    SELECT *, event_timestamp AS t,
        coalesce(origin <> lag(origin) OVER w OR destination <> lag(destination) OVER w
            OR event_timestamp > lag(event_timestamp) OVER w + INTERVAL 12 HOUR, true) AS starts
    FROM raw_telemetry
    WHERE container_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
        AND event_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY container_id ORDER BY event_timestamp, origin, destination)
)
SELECT container_id, trip_number, origin, destination, min(t) AS started_at, max(t) AS ended_at,
    count(*) AS readings, count(*) FILTER ({IS_HIGH}) AS high_readings,
    max(temperature_c) AS max_temp_c
FROM (
    SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY container_id ORDER BY t, origin, destination) AS trip_number
    FROM marked
)
GROUP BY 1, 2, 3, 4
"""

ROLLING_TEMPERATURE = f"""
SELECT container_id, t AS event_timestamp, temperature_c, count(*) OVER w AS points,
    avg(temperature_c) OVER w AS avg_temp_c, max(temperature_c) OVER w AS max_temp_c
FROM ({TEMPERATURE_POINTS})
WINDOW w AS (PARTITION BY container_id ORDER BY epoch_us(t)
    RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
"""

RESAMPLED_TEMPERATURE = f"""
WITH points AS ({TEMPERATURE_POINTS}), spans AS (
    SELECT *, lead(t) OVER {CONTAINER_TIME_WINDOW} AS next_t, lead(temperature_c) OVER {CONTAINER_TIME_WINDOW} AS next_c
    FROM points
    QUALIFY next_t <= t + INTERVAL 60 MINUTE
)
SELECT container_id, t AS grid_time, temperature_c, false AS interpolated
FROM points
WHERE epoch_us(t) % 900000000 = 0
UNION ALL
SELECT container_id, g, temperature_c + (next_c - temperature_c) * (epoch_us(g) - epoch_us(t))
    / (epoch_us(next_t) - epoch_us(t)), true
FROM (SELECT *, unnest(range(date_trunc('hour', t), next_t, INTERVAL 15 MINUTE)) AS g FROM spans)
WHERE g > t
"""

VIBRATION_SHOCK_AFTERMATH = """
SELECT s.container_id, shock_at, s.vibration_g,
    count(temperature_c) FILTER (event_timestamp <= shock_at) AS readings_before,
    count(temperature_c) FILTER (event_timestamp > shock_at) AS readings_after,
    avg(temperature_c) FILTER (event_timestamp <= shock_at) AS avg_temp_before_c,
    avg(temperature_c) FILTER (event_timestamp > shock_at) AS avg_temp_after_c
FROM (
    SELECT container_id, event_timestamp AS shock_at, max(vibration_g) AS vibration_g
    FROM raw_telemetry
    WHERE vibration_g > 5
    GROUP BY 1, 2
) s JOIN raw_telemetry t ON t.container_id = s.container_id
    AND event_timestamp BETWEEN shock_at - INTERVAL 2 HOUR AND shock_at + INTERVAL 2 HOUR
GROUP BY 1, 2, 3
"""
