WITH positions AS (
    SELECT 'player_count' AS topic, kafka_partition, max(kafka_offset) AS stored_offset
    FROM player_events GROUP BY ALL
    UNION ALL
    SELECT 'viewer_count', kafka_partition, max(kafka_offset) FROM viewer_events GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(kafka_offset > stored_offset, true) AS waiting
    FROM topic_messages LEFT JOIN positions USING (topic, kafka_partition)
    WHERE topic IN ('player_count', 'viewer_count')
)
SELECT topic, kafka_partition, stored_offset, max(kafka_offset) AS end_offset,
    count(DISTINCT kafka_offset) FILTER (waiting) AS pending,
    min(published_at) FILTER (waiting) AS oldest_pending_at,
    min(published_at) FILTER (waiting) + INTERVAL 168 HOURS AS expires_at
FROM marked GROUP BY topic, kafka_partition, stored_offset
