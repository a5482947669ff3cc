-- Shared part: the recent player events, and the current value of each gauge.
recent AS (
    SELECT *, epoch_us(ingested_at) - epoch_us(collected_at) AS latency
    FROM player_events WHERE collected_at > TIMESTAMPTZ '2025-03-30 21:05:00+00'
),
sorted AS (
    SELECT list(latency ORDER BY latency) AS latencies,
        95 * (count(*) - 1) // 100 + 1 AS place, 95 * (count(*) - 1) % 100 AS fraction
    FROM recent
),
gauges AS (
    SELECT
        (SELECT round((epoch_us(TIMESTAMPTZ '2025-03-31 21:05:00+00') - epoch_us(max(collected_at))) / 6e6) / 10
            FROM player_events)::DECIMAL(18, 2) AS age,
        (round(1000 * (SELECT count(DISTINCT steam_appid) FROM recent)
            / (SELECT nullif(count(*), 0) FROM game_mapping WHERE is_active)) / 10)::DECIMAL(18, 2) AS coverage,
        (SELECT round((latencies[place] * (100 - fraction) + coalesce(latencies[place + 1], 0) * fraction) / 1e6)
            / 100 FROM sorted)::DECIMAL(18, 2) AS p95,
        (SELECT DATE '2025-03-31' - max(day) FROM fact_popularity)::DECIMAL(18, 2) AS delay
)
