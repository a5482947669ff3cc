WITH
-- include plans/warehouse/daily.sql
SELECT steam_appid, day, avg_player_count, avg_viewer_count,
    (round((avg_viewer_count * 10000)::BIGINT / nullif((avg_player_count * 100)::BIGINT, 0)) / 100)::DECIMAL(16, 2)
        AS viewers_per_player
FROM player_days LEFT JOIN viewer_days USING (steam_appid, day)
