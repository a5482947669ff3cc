WITH players AS (
    SELECT steam_appid, time_bucket(INTERVAL 15 MINUTES, collected_at, 'UTC') AS slot_start,
        arg_max(player_count, (collected_at, player_count)) AS player_count, max(collected_at) AS player_at
    FROM player_events GROUP BY ALL
),
viewers AS (
    SELECT steam_appid, time_bucket(INTERVAL 15 MINUTES, collected_at, 'UTC') AS slot_start,
        arg_max(viewer_count, (collected_at, viewer_count)) AS viewer_count, max(collected_at) AS viewer_at
    FROM viewer_events GROUP BY ALL
)
SELECT * FROM players LEFT JOIN viewers USING (steam_appid, slot_start)
