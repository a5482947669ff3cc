WITH
-- include sources/messages.sql
,
held AS (
    SELECT 'player_count' AS topic, * FROM player_events
    UNION ALL BY NAME SELECT 'viewer_count' AS topic, * FROM viewer_events
),
added AS (
    FROM messages SEMI JOIN game_mapping USING (steam_appid) ANTI JOIN held USING (topic, steam_appid, collected_at)
    WHERE fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, steam_appid, collected_at ORDER BY published_at, kafka_partition, kafka_offset) = 1
)
SELECT topic, steam_appid, collected_at, player_count, twitch_game_id, viewer_count, stream_count,
    kafka_partition, kafka_offset, inserted
FROM (SELECT *, false AS inserted FROM held UNION ALL BY NAME SELECT *, true AS inserted FROM added)
