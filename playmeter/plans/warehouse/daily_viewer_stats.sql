WITH
-- include plans/warehouse/daily.sql
SELECT steam_appid, day, unified_name, avg_viewer_count, max_viewer_count, avg_stream_count,
    viewer_readings AS observation_count
FROM viewer_days JOIN game_mapping USING (steam_appid)
