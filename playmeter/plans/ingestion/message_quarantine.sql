WITH
-- include sources/messages.sql
SELECT topic, kafka_partition, kafka_offset, coalesce(fault, 'unknown_title') AS reason, deliveries, message_value
FROM messages WHERE fault IS NOT NULL OR steam_appid NOT IN (SELECT steam_appid FROM game_mapping)
