WITH steps AS (
    SELECT steam_appid, collected_at AS last_seen_at,
        lead(collected_at) OVER (PARTITION BY steam_appid ORDER BY collected_at) AS next_seen_at,
        epoch_us(coalesce(next_seen_at, TIMESTAMPTZ '2025-03-31 21:05:00+00')) - epoch_us(collected_at) AS gap
    FROM player_events WHERE collected_at <= TIMESTAMPTZ '2025-03-31 21:05:00+00'
)
SELECT steam_appid, last_seen_at, next_seen_at, gap // 60000000 AS gap_minutes
FROM game_mapping LEFT JOIN steps USING (steam_appid)
WHERE is_active AND (gap IS NULL OR gap > 86400000000)
