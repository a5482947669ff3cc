WITH
-- include sources/messages.sql
,
totals AS (
    SELECT topic, coalesce(sum(deliveries), 0)::BIGINT AS sent,
        count(DISTINCT (steam_appid, collected_at)) FILTER (fault IS NULL AND deliveries > 0) AS readings
    FROM (VALUES ('player_count'), ('viewer_count')) AS topics(topic) LEFT JOIN messages USING (topic)
    GROUP BY topic
)
SELECT pass_number, topic, if(pass_number = 1 OR pass_number = 3 AND topic = 'viewer_count', sent, 0) AS received,
    if(pass_number = 1, readings, 0) AS inserted, readings AS rows_after
FROM (SELECT *, unnest([1, 2, 3]) AS pass_number FROM totals)
