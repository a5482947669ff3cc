WITH
-- include plans/warehouse/daily.sql
SELECT steam_appid, day, unified_name, avg_player_count, max_player_count, min_player_count,
    player_readings AS observation_count
FROM player_days JOIN game_mapping USING (steam_appid)
