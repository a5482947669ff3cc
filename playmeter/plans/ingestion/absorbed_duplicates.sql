WITH
-- include sources/messages.sql
,
held AS (
    SELECT 'player_count' AS topic, steam_appid, collected_at, true AS is_held FROM player_events
    UNION SELECT 'viewer_count', steam_appid, collected_at, true FROM viewer_events
),
classed AS (
    SELECT topic, timezone('UTC', published_at)::DATE AS day, deliveries,
        CASE WHEN fault IS NOT NULL OR steam_appid NOT IN (SELECT steam_appid FROM game_mapping) THEN 'rejected'
            WHEN is_held THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY topic, steam_appid, collected_at, fault
                ORDER BY published_at, kafka_partition, kafka_offset) > 1 THEN 'resent'
            ELSE 'inserted'
        END AS fate
    FROM messages LEFT JOIN held USING (topic, steam_appid, collected_at)
    WHERE topic IN ('player_count', 'viewer_count')
)
SELECT topic, day, sum(deliveries)::BIGINT AS received, sum(deliveries - 1)::BIGINT AS redelivered,
    count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'resent') AS resent, count(*) FILTER (fate = 'inserted') AS inserted
FROM classed GROUP BY topic, day
