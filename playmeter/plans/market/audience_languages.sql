WITH
-- include sources/answers.sql
, lists AS (
    SELECT identifier, items, audiences FROM answers
    WHERE source = 'twitch_viewers' AND items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY identifier, collected_at ORDER BY call_id) = 1
),
by_language AS (
    SELECT identifier AS twitch_game_id,
        CASE WHEN json_type(item, '$.language') = 'VARCHAR' THEN item ->> 'language' END AS spoken,
        sum(audience)::BIGINT AS watching
    FROM (SELECT identifier, unnest(items) AS item, unnest(audiences) AS audience FROM lists)
    GROUP BY ALL
)
SELECT twitch_game_id, count(spoken) OVER category AS languages, (sum(watching) OVER category)::BIGINT AS viewers,
    spoken AS top_language,
    CASE WHEN spoken IS NOT NULL THEN (round(1000 * watching / nullif(viewers, 0)) / 10)::DECIMAL(14, 1) END
        AS top_language_pct
FROM by_language
WINDOW category AS (PARTITION BY twitch_game_id)
QUALIFY row_number() OVER (PARTITION BY twitch_game_id ORDER BY spoken IS NULL, watching DESC, spoken) = 1
