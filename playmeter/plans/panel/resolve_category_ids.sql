WITH
-- include sources/answers.sql
,
catalogue AS (
    SELECT item ->> 'id' AS id, item ->> 'name' AS name,
        nullif(regexp_replace(lower(name), '[^a-z0-9]', '', 'g'), '') AS normal
    FROM (SELECT unnest(items) AS item FROM answers WHERE source = 'category_search')
    WHERE id IS NOT NULL
),
titles AS (SELECT * FROM game_mapping WHERE is_active AND twitch_game_id IS NULL),
hits AS (
    SELECT steam_appid, id, 1 AS attempt, 'unified_name' AS matched_on, 'exact' AS match_kind
    FROM titles JOIN catalogue ON name = unified_name
    UNION ALL
    SELECT steam_appid, id, 2, 'unified_name', 'normalised'
    FROM titles JOIN catalogue ON normal = regexp_replace(lower(unified_name), '[^a-z0-9]', '', 'g')
    UNION ALL
    SELECT steam_appid, id, 3, 'steam_name', 'exact' FROM titles JOIN catalogue ON name = steam_name
    UNION ALL
    SELECT steam_appid, id, 4, 'steam_name', 'normalised'
    FROM titles JOIN catalogue ON normal = regexp_replace(lower(steam_name), '[^a-z0-9]', '', 'g')
)
SELECT steam_appid, id AS twitch_game_id, matched_on, match_kind
FROM titles LEFT JOIN hits USING (steam_appid)
QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY attempt, id) = 1
