WITH
-- include sources/answers.sql
SELECT call_id, 'player_count' AS topic, identifier AS message_key, steam_appid, unified_name,
    players AS player_count, collected_at
FROM faults JOIN game_mapping ON identifier = steam_appid::VARCHAR
WHERE source = 'steam_player_count' AND cause IS NULL AND is_active
