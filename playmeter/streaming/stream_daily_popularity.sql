WITH
-- include plans/warehouse/daily.sql
SELECT steam_appid, day, avg_player_count, max_player_count, player_readings, avg_viewer_count, max_viewer_count
FROM player_days LEFT JOIN viewer_days USING (steam_appid, day) JOIN game_mapping USING (steam_appid)
WHERE is_active
