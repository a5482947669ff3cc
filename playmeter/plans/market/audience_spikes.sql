WITH
-- include plans/warehouse/daily.sql
,
compared AS (
    SELECT v.steam_appid, v.day, v.avg_viewer_count,
        (round((sum(b.avg_viewer_count) * 100)::BIGINT / count(*)) / 100)::DECIMAL(12, 2) AS baseline,
        count(*)::INTEGER AS baseline_days
    FROM viewer_days AS v
    JOIN viewer_days AS b ON b.steam_appid = v.steam_appid AND v.day - b.day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT c.*, today.avg_player_count AS players_that_day, tomorrow.avg_player_count AS players_next_day
FROM compared AS c
LEFT JOIN player_days AS today ON today.steam_appid = c.steam_appid AND today.day = c.day
LEFT JOIN player_days AS tomorrow ON tomorrow.steam_appid = c.steam_appid AND tomorrow.day = c.day + 1
WHERE baseline_days >= 3 AND avg_viewer_count >= 10 AND avg_viewer_count > 3 * baseline
