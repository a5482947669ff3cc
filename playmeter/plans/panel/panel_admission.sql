WITH
-- include sources/panel_files.sql
,
-- include sources/answers.sql
,
candidates AS (
    SELECT * FROM entries
    WHERE kind = 'candidates' AND steam_appid IS NOT NULL AND unified_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY file_id, place) = 1
),
listings AS (
    SELECT identifier, success, block FROM answers WHERE source = 'store_listing'
    QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY call_id DESC) = 1
),
vetted AS (
    SELECT *,
        regexp_replace(lower(unified_name), '[^a-z0-9]', '', 'g') AS ours,
        regexp_replace(lower(coalesce(block ->> '$.data.name', '')), '[^a-z0-9]', '', 'g') AS theirs,
        coalesce(block ->> '$.data.genres[*].description', []) AS genres,
        CASE WHEN success IS NOT TRUE THEN 'lookup_failed'
            WHEN (block ->> '$.data.type') IS DISTINCT FROM 'game' THEN 'not_game'
            WHEN NOT contains(ours, theirs) AND NOT contains(theirs, ours) THEN 'name_differs'
            WHEN (entry -> '_hors_panel')::VARCHAR = 'true' THEN 'excluded'
            WHEN NOT list_contains(genres, 'Indie')
                AND (entry -> '_initial')::VARCHAR IS DISTINCT FROM 'true' THEN 'not_indie'
            ELSE 'kept'
        END AS verdict
    FROM candidates LEFT JOIN listings ON identifier = steam_appid::VARCHAR
)
SELECT steam_appid, unified_name, verdict,
    CASE WHEN verdict = 'kept' THEN coalesce(
        [d ->> '$' FOR d IN json_extract(block, '$.data.developers[*]') IF json_type(d) = 'VARCHAR'][1],
        'inconnu') END AS developer,
    CASE WHEN verdict = 'kept' THEN coalesce(
        [g FOR g IN genres IF g NOT IN ('Indie', 'Early Access', 'Free To Play', 'Casual')][1],
        [g FOR g IN genres IF g = 'Indie'][1]) END AS genre,
    CASE WHEN verdict = 'kept' AND ours <> theirs THEN block ->> '$.data.name' END AS steam_name
FROM vetted
