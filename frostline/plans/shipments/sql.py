"""DuckDB SQL versions of the shipment jobs, which join each shipment to all of its readings."""

from frostline.plans.models.sql import HEALTH, IS_HIGH, SHELF_LIFE, WORST_HEALTH

# These conditions expect shipments aliased as `s` and readings as `t`.
TRIP_TIME_CONDITION = (
    "t.event_timestamp BETWEEN s.dispatched_at AND coalesce(s.arrived_at, 'infinity')"
)
SHIPMENT_JOIN_CONDITION = f"t.container_id = s.container_id AND {TRIP_TIME_CONDITION}"

SHIPMENT_COLD_CHAIN_REPORT = f"""
SELECT shipment_id, count(t.container_id) AS readings, count(*) FILTER ({IS_HIGH}) AS high_readings,
    min(believable) AS min_temp_c, max(believable) AS max_temp_c,
    10000 / -ln(avg(exp(-10000 / (believable + 273.15)))) - 273.15 AS mean_kinetic_temp_c,
    max(vibration_g) AS max_vibration_g
FROM shipments s LEFT JOIN (
    SELECT *, if(temperature_c BETWEEN -20 AND 50, temperature_c, NULL) AS believable
    FROM raw_telemetry
) t ON {SHIPMENT_JOIN_CONDITION}
GROUP BY shipment_id
"""

SHIPMENT_CUMULATIVE_SPOILAGE = f"""
WITH spans AS (
    SELECT shipment_id, {WORST_HEALTH} AS health,
        (epoch_us(lead(event_timestamp, 1, arrived_at) OVER (
            PARTITION BY shipment_id ORDER BY event_timestamp))
            - epoch_us(event_timestamp)) / 3.6e9 AS hours
    FROM shipments s JOIN raw_telemetry t ON {SHIPMENT_JOIN_CONDITION} AND event_timestamp < arrived_at
    GROUP BY shipment_id, arrived_at, event_timestamp
)
SELECT shipment_id, sum(if(health = 'OPTIMAL', hours, 0)) AS optimal_hours,
    sum(if(health = 'MEDIUM_RISK', hours, 0)) AS medium_risk_hours,
    sum(if(health = 'HIGH_RISK', hours, 0)) AS high_risk_hours,
    pow(0.98, optimal_hours) * pow(0.92, medium_risk_hours) * pow(0.82, high_risk_hours)
        AS remaining_share
FROM spans
GROUP BY shipment_id
"""

SHIPMENT_REROUTE_GAIN = f"""
SELECT shipment_id, s.commodity, min(event_timestamp) AS first_alert_at,
    if(s.commodity = 'Avocado', 0.11, 0.08)::DECIMAL(10, 2) AS arbitrage_margin_usd,
    (arbitrage_margin_usd * load_kg)::DECIMAL(18, 2) AS gain_usd,
    (epoch_us(arrived_at) - epoch_us(first_alert_at)) / 3.6e9 AS lead_hours
FROM shipments s JOIN raw_telemetry t ON {SHIPMENT_JOIN_CONDITION}
WHERE s.commodity IN ('Avocado', 'Mango') AND {HEALTH} = 'HIGH_RISK'
GROUP BY shipment_id, s.commodity, load_kg, arrived_at
"""

LANE_TRAVEL_TIME_AUDIT = """
SELECT origin, destination, planned_hours, count(*) AS shipment_count,
    median(hours) AS median_hours, max(hours) AS max_hours,
    if(planned_hours IS NULL, NULL, count(*) FILTER (hours > planned_hours)) AS late_shipments
FROM (
    SELECT origin, destination, (epoch_us(arrived_at) - epoch_us(dispatched_at)) / 3.6e9 AS hours,
        (SELECT min(travel_time_hours) FROM route_distances r
            WHERE r.origin = s.origin AND r.market = s.destination) AS planned_hours
    FROM shipments s
)
WHERE origin IS NOT NULL AND destination IS NOT NULL AND hours > 0
GROUP BY 1, 2, 3
"""

RISK_THRESHOLD_BACKTEST = f"""
WITH thresholds AS (
    SELECT temp_threshold_c, unnest([85, 90, 95]) AS humidity_threshold_pct
    FROM (SELECT unnest([8, 10, 12, 15]) AS temp_threshold_c)
), verdicts AS (
    SELECT spoiled, max(temperature_c) AS warmest, max(humidity_pct) AS dampest
    FROM shipments s JOIN raw_telemetry t ON {SHIPMENT_JOIN_CONDITION}
    GROUP BY shipment_id, spoiled
)
SELECT temp_threshold_c, humidity_threshold_pct,
    count(*) FILTER (flagged AND spoiled) AS true_positives,
    count(*) FILTER (flagged AND NOT spoiled) AS false_positives,
    count(*) FILTER (NOT flagged AND spoiled) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT spoiled) AS true_negatives
FROM (
    SELECT *, (warmest > temp_threshold_c OR dampest > humidity_threshold_pct) IS TRUE AS flagged
    FROM thresholds LEFT JOIN verdicts ON spoiled IS NOT NULL
)
GROUP BY 1, 2
"""

UNMONITORED_SHIPMENTS = f"""
SELECT shipment_id, container_id, respelled_readings, factory_id_readings,
    CASE WHEN container_id IS NULL OR dispatched_at IS NULL OR arrived_at < dispatched_at
            THEN 'faulty_booking'
        WHEN respelled_readings > 0 THEN 'misspelt_id'
        WHEN factory_id_readings > 0 THEN 'factory_id' ELSE 'no_signal' END AS likely_cause
FROM (
    SELECT *,
        (SELECT count(*) FROM raw_telemetry t
            WHERE upper(trim(t.container_id, ' ')) = upper(trim(s.container_id, ' '))
                AND {TRIP_TIME_CONDITION}) AS respelled_readings,
        (SELECT count(*) FROM raw_telemetry t
            WHERE t.container_id = 'LOGGER-0000000' AND t.commodity = s.commodity
                AND t.origin = s.origin AND t.destination = s.destination
                AND {TRIP_TIME_CONDITION}) AS factory_id_readings
    FROM (FROM shipments s ANTI JOIN raw_telemetry t ON {SHIPMENT_JOIN_CONDITION}) s
)
"""

REPAIRED_IDS = f"""
WITH unnamed AS (
    SELECT s.* FROM shipments s JOIN ({UNMONITORED_SHIPMENTS}) USING (shipment_id)
    WHERE likely_cause = 'factory_id'
), examined AS (
    SELECT *, container_id = 'LOGGER-0000000' AS from_factory,
        (SELECT list(DISTINCT upper(trim(s.container_id, ' '))) FROM unnamed s
            WHERE t.container_id = 'LOGGER-0000000' AND t.commodity = s.commodity
                AND t.origin = s.origin AND t.destination = s.destination
                AND {TRIP_TIME_CONDITION}) AS candidates
    FROM raw_telemetry t
)
SELECT * EXCLUDE (from_factory, candidates),
    if(len(candidates) = 1, candidates[1], upper(trim(container_id, ' '))) AS repaired_id,
    CASE WHEN len(candidates) = 1 THEN 'attributed' WHEN len(candidates) > 1 THEN 'ambiguous'
        WHEN from_factory THEN 'unmatched' WHEN repaired_id <> container_id THEN 'respelt'
        ELSE 'unchanged' END AS repair
FROM examined
"""

CARGO_BY_STATUS = f"""
WITH newest AS (
    SELECT snapshot_at, s.destination, load_kg, t.event_timestamp, {SHELF_LIFE} AS shelf_life,
        (SELECT max(travel_time_hours) FROM route_distances r
            WHERE r.origin = s.origin AND r.market = s.destination)
            - (epoch_us(t.event_timestamp) - epoch_us(dispatched_at)) / 3.6e9 AS hours_left
    FROM generate_series(TIMESTAMP '2025-03-02', TIMESTAMP '2025-03-29', INTERVAL 1 DAY)
        AS days(snapshot_at)
    JOIN shipments s
        ON dispatched_at <= snapshot_at AND snapshot_at < coalesce(arrived_at, 'infinity')
    LEFT JOIN raw_telemetry t ON t.container_id = s.container_id
        AND t.event_timestamp BETWEEN dispatched_at AND snapshot_at AND ingested_at <= snapshot_at
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id, snapshot_at ORDER BY t.event_timestamp DESC, shelf_life) = 1
)
SELECT snapshot_at, destination,
    CASE WHEN event_timestamp IS NULL THEN 'UNOBSERVED' WHEN hours_left >= shelf_life THEN 'AT RISK'
        WHEN shelf_life <= 16 THEN 'WARNING' ELSE 'SAFE' END AS load_status,
    count(*) AS shipment_count, sum(load_kg)::BIGINT AS load_kg
FROM newest
GROUP BY 1, 2, 3
"""
