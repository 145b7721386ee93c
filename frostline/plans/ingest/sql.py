"""DuckDB SQL equivalents of the ingestion jobs, excluding load times and free-form error text."""

READING_SELECT_LIST = """container_id, commodity, origin, destination, temperature_c, humidity_pct,
    vibration_g, event_timestamp"""

SORTED_WIRE_KEYS = """['commodity', 'container_id', 'destination', 'humidity_pct', 'origin',
    'temperature_c', 'timestamp', 'vibration_g']"""

# Requires an `events` relation whose `event` column is a JSON object or null.
DECODED_EVENTS = rf"""
SELECT *,
    list_filter({SORTED_WIRE_KEYS}, lambda k: k NOT IN json_keys(event)) AS absent,
    event ->> 'container_id' AS container_id, event ->> 'commodity' AS commodity,
    event ->> 'origin' AS origin, event ->> 'destination' AS destination,
    try_cast(event ->> 'temperature_c' AS DOUBLE) AS temperature_c,
    try_cast(event ->> 'humidity_pct' AS DOUBLE) AS humidity_pct,
    try_cast(event ->> 'vibration_g' AS DOUBLE) AS vibration_g,
    regexp_extract(event ->> 'timestamp',
        '^(\d\d\d\d-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
        ['wall', 'sign', 'hh', 'mm']) AS clock,
    try_cast(left(clock['wall'], 26) AS TIMESTAMP) - to_minutes(coalesce(
        if(clock['sign'] = '-', -1, 1)
            * (try_cast(clock['hh'] AS INT) * 60 + try_cast(clock['mm'] AS INT)),
        0)) AS event_timestamp,
    json_type(event, 'temperature_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS bare_temperature,
    coalesce(temperature_c BETWEEN -20 AND 50, false) AS believable,
    list_bool_and(list_transform({SORTED_WIRE_KEYS}, lambda k: CASE
        WHEN json_type(event, k) = 'NULL' THEN true
        WHEN k = 'timestamp' THEN event_timestamp IS NOT NULL
        WHEN k IN ('temperature_c', 'humidity_pct', 'vibration_g')
            THEN regexp_full_match(event ->> k, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(event ->> k AS DOUBLE))
        ELSE json_type(event, k) = 'VARCHAR'
            AND length(event ->> k) <= if(k IN ('origin', 'destination'), 100, 50)
    END)) AS fits
FROM events
"""

PAYLOAD_OBJECT = """CASE WHEN json_valid(payload)
    THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END"""

DECODED_MESSAGES = f"""
WITH events AS (SELECT *, {PAYLOAD_OBJECT} AS event FROM telemetry_messages)
SELECT *,
    CASE WHEN event IS NULL THEN 'malformed' WHEN len(absent) > 0 THEN 'missing_fields'
        WHEN NOT (bare_temperature AND believable) THEN 'out_of_bounds' END AS reason,
    coalesce(reason, if(fits, 'loaded', 'unloadable')) AS outcome
FROM ({DECODED_EVENTS})
"""

DECODED_DEAD_LETTERS = f"""
WITH events AS (
    SELECT *, envelope ->> 'error' AS error,
        if(json_type(envelope, 'corrupted_event') = 'OBJECT',
            json_extract(envelope, 'corrupted_event'), NULL) AS event
    FROM (SELECT *, {PAYLOAD_OBJECT} AS envelope FROM dead_letter_messages)
)
{DECODED_EVENTS}
"""

MESSAGE_ROUTES = f"""
SELECT message_id, if(reason IS NULL, 'iot_telemetry', 'iot_telemetry_dlq') AS topic, reason,
    if(reason = 'missing_fields', array_to_string(absent, ','), NULL) AS missing_fields
FROM ({DECODED_MESSAGES})
"""

LOADABLE_READINGS = f"""
SELECT message_id, {READING_SELECT_LIST} FROM ({DECODED_MESSAGES})
WHERE event IS NOT NULL AND len(absent) = 0 AND fits
"""

PUBLISHABLE_READINGS = f"""
SELECT {READING_SELECT_LIST},
    replace(strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00'
        AS timestamp_text
FROM raw_telemetry
WHERE temperature_c BETWEEN -20 AND 50
"""

MESSAGE_SCHEMA_PROFILE = f"""
SELECT field_name,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type,
    field_name IN {SORTED_WIRE_KEYS} AS required,
    count(*) AS messages, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM (
    SELECT received_at, unnest(json_keys(event)) AS field_name,
        unnest(json_type(event, '$.*')) AS kind
    FROM (SELECT received_at, {PAYLOAD_OBJECT} AS event FROM telemetry_messages)
)
GROUP BY ALL
"""

BACKFILL_MISSING_READINGS = f"""
SELECT min(message_id) AS message_id, {READING_SELECT_LIST}, count(*) AS copies
FROM (SELECT *, ({READING_SELECT_LIST}) AS reading FROM ({DECODED_MESSAGES}) WHERE outcome = 'loaded') offered
ANTI JOIN (SELECT ({READING_SELECT_LIST}) AS reading FROM raw_telemetry) known
    ON offered.reading IS NOT DISTINCT FROM known.reading
GROUP BY ALL
"""

DEAD_LETTER_TRIAGE = f"""
SELECT if(json_type(event, 'container_id') = 'VARCHAR', container_id, NULL) AS container_id,
    CASE WHEN event IS NULL THEN 'unreadable'
        WHEN starts_with(error, 'Missing mandatory fields') THEN 'missing_fields'
        WHEN starts_with(error, 'Temperature value out of bounds') THEN 'out_of_bounds'
        ELSE 'other' END AS cause,
    count(*) AS messages, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(absent)))), ','), '')
        AS absent_keys
FROM ({DECODED_DEAD_LETTERS})
GROUP BY 1, 2
"""

DEAD_LETTER_REPLAY = f"""
SELECT min(message_id) AS message_id, {READING_SELECT_LIST}, count(*) AS copies
FROM ({DECODED_DEAD_LETTERS})
WHERE len(absent) = 0 AND believable AND fits
GROUP BY ALL
"""

DEDUPLICATE_RAW_TELEMETRY = f"""
SELECT {READING_SELECT_LIST}, min(ingested_at) AS ingested_at, count(*) AS copies,
    event_timestamp::DATE AS event_date
FROM raw_telemetry
GROUP BY ALL
"""

INGESTION_LAG_DAILY = """
WITH lags AS (
    SELECT ingested_at::DATE AS ingest_date,
        floor((epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6)::BIGINT AS lag_seconds,
        container_id IS NOT NULL AND event_timestamp < max(event_timestamp) OVER (
            PARTITION BY container_id ORDER BY ingested_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS overtaken
    FROM raw_telemetry
    WHERE event_timestamp IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT ingest_date, count(*) AS readings, count(*) FILTER (lag_seconds < 0) AS future_readings,
    count(*) FILTER (overtaken) AS out_of_order_readings,
    list_sort(list(lag_seconds))[ceil(count(*) * 0.5)::BIGINT] AS median_lag_seconds,
    list_sort(list(lag_seconds))[ceil(count(*) * 0.95)::BIGINT] AS p95_lag_seconds,
    max(lag_seconds) AS max_lag_seconds
FROM lags
GROUP BY ingest_date
"""
