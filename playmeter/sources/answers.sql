-- Shared part: every call with the typed fields of its answer.
bodies AS (
    SELECT *,
        CASE WHEN call_error IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
            THEN try_cast(payload AS JSON) END AS body
    FROM api_calls
),
parts AS (
    SELECT *,
        body -> '$.response.result' AS raw_result,
        body -> '$.response.player_count' AS raw_count,
        json_extract(body, '$."' || nullif(identifier, '') || '"') AS block,
        block -> '$.data.price_overview' AS offer,
        CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END AS items
    FROM bodies
),
answers AS (
    SELECT *,
        CASE WHEN json_type(raw_result) LIKE '%BIGINT' THEN try_cast(raw_result AS BIGINT) END AS result,
        CASE WHEN json_type(raw_count) LIKE '%BIGINT' THEN try_cast(raw_count AS BIGINT) END AS players,
        coalesce((block -> '$.success')::VARCHAR = 'true', false) AS success,
        CASE WHEN json_type(offer, '$.final') LIKE '%BIGINT'
            THEN try_cast(offer ->> 'final' AS BIGINT) END AS final_cents,
        CASE WHEN json_type(offer, '$.initial') LIKE '%BIGINT'
            THEN try_cast(offer ->> 'initial' AS BIGINT) END AS initial_cents,
        CASE WHEN json_type(offer, '$.discount_percent') LIKE '%BIGINT'
            THEN try_cast(offer ->> 'discount_percent' AS BIGINT) END AS discount,
        CASE WHEN json_type(offer, '$.currency') = 'VARCHAR' THEN offer ->> 'currency' END AS money,
        [CASE WHEN json_type(item, '$.viewer_count') LIKE '%BIGINT'
            THEN try_cast(item ->> 'viewer_count' AS BIGINT) ELSE 0 END FOR item IN items] AS audiences,
        CASE WHEN items IS NOT NULL THEN coalesce(list_sum(audiences), 0)::BIGINT END AS audience,
        coalesce(len(items) >= 100 AND json_type(body, '$.pagination.cursor') = 'VARCHAR'
            AND (body ->> '$.pagination.cursor') <> '', false) AS cut_short
    FROM parts
),
faults AS (
    SELECT *,
        CASE WHEN call_error IS NOT NULL THEN split_part(call_error, ':', 1)
            WHEN body IS NULL THEN 'unreadable'
            WHEN source = 'steam_player_count' AND result IS DISTINCT FROM 1 THEN 'refused'
            WHEN source = 'steam_appdetails' AND NOT success THEN 'refused'
            WHEN source = 'steam_player_count' AND players IS NULL THEN 'no_data'
            WHEN source = 'twitch_viewers' AND items IS NULL THEN 'no_data'
            WHEN source = 'steam_appdetails' AND final_cents IS NULL THEN 'no_data'
        END AS cause,
        row_number() OVER (PARTITION BY source, identifier, collected_at ORDER BY call_id) AS attempt
    FROM answers
    WHERE source IN ('steam_player_count', 'twitch_viewers', 'steam_appdetails')
)
