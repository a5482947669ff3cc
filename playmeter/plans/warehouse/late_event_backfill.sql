WITH events AS (
    SELECT *, timezone('UTC', collected_at)::DATE AS day,
        timezone('UTC', ingested_at) > day + INTERVAL '26 hours 30 minutes' AS late
    FROM player_events
)
SELECT steam_appid, day, count(*) FILTER (NOT late) AS on_time_events, count(*) FILTER (late) AS late_events,
    (round(100 * sum(player_count) FILTER (NOT late) / on_time_events) / 100)::DECIMAL(12, 2) AS promoted_avg,
    (round(100 * sum(player_count) / count(*)) / 100)::DECIMAL(12, 2) AS corrected_avg,
    max(player_count) AS corrected_max, max(ingested_at) AS last_ingested_at,
    CASE WHEN on_time_events = 0 THEN 'inserted' ELSE 'updated' END AS action
FROM events GROUP BY steam_appid, day HAVING late_events > 0
