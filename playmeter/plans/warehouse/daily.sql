-- Shared part: daily figures per title, and the title that each game stands for.
-- Dividing whole hundredths keeps every rounding tie exact.
player_days AS (
    SELECT steam_appid, timezone('UTC', collected_at)::DATE AS day,
        (round(100 * sum(player_count) / count(*)) / 100)::DECIMAL(12, 2) AS avg_player_count,
        max(player_count) AS max_player_count, min(player_count) AS min_player_count,
        count(*) AS player_readings
    FROM player_events GROUP BY ALL
),
viewer_days AS (
    SELECT steam_appid, timezone('UTC', collected_at)::DATE AS day,
        (round(100 * sum(viewer_count) / count(*)) / 100)::DECIMAL(12, 2) AS avg_viewer_count,
        max(viewer_count) AS max_viewer_count,
        (round(100 * sum(stream_count) / count(*)) / 100)::DECIMAL(12, 2) AS avg_stream_count,
        count(*) AS viewer_readings
    FROM viewer_events GROUP BY ALL
),
game_titles AS (
    SELECT game_id, min(steam_appid) AS steam_appid FROM dim_games GROUP BY ALL
)
