WITH
-- include sources/answers.sql
,
sent AS (
    SELECT 'player_count' AS topic, steam_appid, collected_at, players AS reading
    FROM faults JOIN game_mapping ON identifier = steam_appid::VARCHAR
    WHERE source = 'steam_player_count' AND cause IS NULL AND is_active
    UNION ALL
    SELECT 'viewer_count', steam_appid, collected_at, audience
    FROM faults JOIN game_mapping ON identifier = twitch_game_id
    WHERE source = 'twitch_viewers' AND cause IS NULL AND is_active
),
held AS (
    SELECT 'player_count' AS topic, steam_appid, collected_at, ingested_at FROM player_events
    UNION ALL
    SELECT 'viewer_count', steam_appid, collected_at, ingested_at FROM viewer_events
),
landed AS (
    SELECT *, false AS added FROM held
    UNION ALL
    SELECT DISTINCT topic, steam_appid, collected_at, TIMESTAMPTZ '2025-03-31 21:05:00+00', true
    FROM sent ANTI JOIN held USING (topic, steam_appid, collected_at) WHERE reading BETWEEN 0 AND 2147483647
),
figures AS (
    SELECT feeds.topic,
        (SELECT count(*) FROM api_calls WHERE source = polled) AS calls,
        (SELECT count(*) FROM sent WHERE sent.topic = feeds.topic) AS published,
        count(*) FILTER (added) AS inserted, count(steam_appid) AS rows_after,
        count(*) FILTER (ingested_at >= TIMESTAMPTZ '2025-03-31 20:55:00+00') AS recent_rows,
        (round((epoch_us(TIMESTAMPTZ '2025-03-31 21:05:00+00') - epoch_us(max(collected_at))) / 6e6) / 10)
            ::DECIMAL(14, 1) AS age_minutes
    FROM (VALUES ('player_count', 'steam_player_count'), ('viewer_count', 'twitch_viewers')) AS feeds(topic, polled)
    LEFT JOIN landed ON landed.topic = feeds.topic
    GROUP BY feeds.topic, polled
)
SELECT *, topic = 'viewer_count' OR coalesce(recent_rows > 0 AND age_minutes <= 90, false) AS passed FROM figures
