WITH readings AS (
    SELECT steam_appid, 'players' AS feed, player_count AS reading, collected_at FROM player_events
    UNION ALL SELECT steam_appid, 'viewers', viewer_count, collected_at FROM viewer_events
),
weeks AS (
    SELECT steam_appid, feed, floor((DATE '2025-03-31' - timezone('UTC', collected_at)::DATE) / 7) AS weeks_ago,
        round(100 * sum(reading) / count(*)) AS cents
    FROM readings GROUP BY ALL
),
means AS (
    SELECT steam_appid, max(cents) FILTER (feed = 'players' AND weeks_ago = 0) AS playing,
        max(cents) FILTER (feed = 'players' AND weeks_ago = 1) AS played,
        max(cents) FILTER (feed = 'viewers' AND weeks_ago = 0) AS watching
    FROM weeks GROUP BY steam_appid
),
offers AS (
    FROM price_snapshots
    QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
SELECT steam_appid, unified_name, genre, (playing / 100)::DECIMAL(12, 2) AS players_this_week,
    (played / 100)::DECIMAL(12, 2) AS players_last_week,
    (round(1000 * (playing - played) / nullif(played, 0)) / 10)::DECIMAL(18, 1) AS growth_pct,
    (watching / 100)::DECIMAL(12, 2) AS viewers_this_week,
    (rank() OVER (PARTITION BY genre ORDER BY playing DESC NULLS LAST))::INTEGER AS genre_rank,
    price_final AS price, currency, discount_percent
FROM game_mapping LEFT JOIN means USING (steam_appid) LEFT JOIN offers USING (steam_appid)
WHERE is_active
