WITH
-- include sources/answers.sql
SELECT call_id, steam_appid, 'viewer_count' AS topic, steam_appid::VARCHAR AS message_key, twitch_game_id,
    unified_name, audience AS viewer_count, len(items)::INTEGER AS stream_count, cut_short AS truncated,
    collected_at
FROM faults JOIN game_mapping ON identifier = twitch_game_id
WHERE source = 'twitch_viewers' AND cause IS NULL AND is_active
