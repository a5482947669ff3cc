-- Shared part: every distinct message with its typed fields and what is wrong with its form.
delivered AS (
    SELECT *, count(*) AS deliveries FROM topic_messages GROUP BY ALL
),
fields AS (
    SELECT *,
        CASE WHEN json_type(try_cast(message_value AS JSON)) = 'OBJECT'
            THEN try_cast(message_value AS JSON) END AS body,
        CASE WHEN json_type(body, '$.steam_appid') LIKE '%BIGINT'
            THEN try_cast(body ->> 'steam_appid' AS BIGINT) END AS steam_appid,
        CASE WHEN regexp_full_match(
                body ->> 'collected_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(body ->> 'collected_at' AS TIMESTAMPTZ) END AS collected_at,
        CASE WHEN topic = 'player_count' AND json_type(body, '$.player_count') LIKE '%BIGINT'
            THEN try_cast(body ->> 'player_count' AS INTEGER) END AS player_count,
        CASE WHEN topic = 'viewer_count' AND json_type(body, '$.twitch_game_id') = 'VARCHAR'
            THEN body ->> 'twitch_game_id' END AS twitch_game_id,
        CASE WHEN topic = 'viewer_count' AND json_type(body, '$.viewer_count') LIKE '%BIGINT'
            THEN try_cast(body ->> 'viewer_count' AS INTEGER) END AS viewer_count,
        CASE WHEN topic = 'viewer_count' AND json_type(body, '$.stream_count') LIKE '%BIGINT'
            THEN try_cast(body ->> 'stream_count' AS INTEGER) END AS stream_count,
        ['steam_appid', 'collected_at'] || CASE WHEN topic = 'player_count'
            THEN ['player_count'] ELSE ['twitch_game_id', 'viewer_count', 'stream_count'] END AS required
    FROM delivered
),
messages AS (
    SELECT * EXCLUDE (body, required),
        CASE WHEN topic NOT IN ('player_count', 'viewer_count') THEN 'unknown_topic'
            WHEN body IS NULL THEN 'unreadable'
            WHEN list_bool_or([(body ->> field) IS NULL FOR field IN required]) THEN 'missing_field'
            WHEN steam_appid IS NULL OR collected_at IS NULL THEN 'bad_type'
            WHEN topic = 'player_count' AND player_count IS NULL THEN 'bad_type'
            WHEN topic = 'viewer_count'
                AND (twitch_game_id IS NULL OR viewer_count IS NULL OR stream_count IS NULL) THEN 'bad_type'
            WHEN least(player_count, viewer_count, stream_count) < 0 THEN 'negative_count'
        END AS fault
    FROM fields
)
