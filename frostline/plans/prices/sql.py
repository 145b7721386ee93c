"""DuckDB SQL equivalents of the price jobs."""

DEDUPLICATED_UPDATES = """
SELECT DISTINCT ON (commodity, market, effective_at) * REPLACE (withdrawn IS TRUE AS withdrawn)
FROM price_updates
WHERE commodity IS NOT NULL AND market IS NOT NULL AND effective_at IS NOT NULL
ORDER BY update_id DESC
"""

CURRENT_PRICES = f"""
WITH newest AS (
    SELECT DISTINCT ON (commodity, market) * FROM ({DEDUPLICATED_UPDATES}) ORDER BY effective_at DESC
), opening AS (
    SELECT DISTINCT ON (commodity, market) *
    FROM market_prices
    WHERE commodity IS NOT NULL AND market IS NOT NULL
    ORDER BY price_per_kg DESC NULLS LAST, quality_premium DESC NULLS LAST
)
SELECT commodity, market, price_per_kg, quality_premium, effective_at
FROM newest
WHERE NOT withdrawn
UNION ALL
SELECT *, NULL FROM opening ANTI JOIN newest USING (commodity, market)
"""

PRICE_HISTORY_PERIODS = f"""
WITH changes AS (
    SELECT *, if(withdrawn, [], [price_per_kg, quality_premium]) AS state
    FROM ({DEDUPLICATED_UPDATES})
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY commodity, market ORDER BY effective_at)
)
SELECT commodity, market, effective_at AS valid_from,
    lead(effective_at) OVER (PARTITION BY commodity, market ORDER BY effective_at) AS valid_to,
    price_per_kg, quality_premium
FROM changes
QUALIFY NOT withdrawn
"""

READINGS_PRICED_AT_EVENT_TIME = f"""
SELECT t.container_id, t.commodity, t.destination, t.event_timestamp, q.price_per_kg,
    q.quality_premium, q.effective_at AS price_effective_at
FROM raw_telemetry t LEFT JOIN (
    SELECT *, lead(effective_at, 1, TIMESTAMP 'infinity') OVER (
        PARTITION BY commodity, market ORDER BY effective_at) AS replaced_at
    FROM ({DEDUPLICATED_UPDATES})
    QUALIFY NOT withdrawn
) q ON q.commodity = t.commodity AND q.market = t.destination
    AND q.effective_at <= t.event_timestamp AND t.event_timestamp < q.replaced_at
"""

MARKET_PRICE_SPREAD_DAILY = f"""
SELECT commodity, price_date, count(*) AS markets,
    first(market ORDER BY price_per_kg, market) AS low_market, min(price_per_kg) AS low_price,
    first(market ORDER BY price_per_kg DESC, market) AS high_market,
    max(price_per_kg) AS high_price, (high_price - low_price)::DECIMAL(11, 2) AS spread
FROM (
    SELECT DISTINCT ON (commodity, market, price_date) *, effective_at::DATE AS price_date
    FROM ({DEDUPLICATED_UPDATES})
    ORDER BY effective_at DESC
)
WHERE NOT withdrawn AND price_per_kg IS NOT NULL
GROUP BY commodity, price_date
"""
