WITH
-- include sources/panel_files.sql
,
listed AS (
    SELECT *,
        [CASE WHEN json_type(entry, field) = 'VARCHAR' THEN entry ->> field END
            FOR field IN ['developer', 'genre', '_nom_steam']] AS texts
    FROM entries
    WHERE kind = 'watchlist' AND steam_appid > 0 AND unified_name IS NOT NULL
        AND (entry -> '_desactive')::VARCHAR IS DISTINCT FROM 'true'
    QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY file_id DESC, place DESC) = 1
)
SELECT steam_appid, listed.unified_name, texts[1] AS developer, texts[2] AS genre,
    coalesce(texts[3], m.steam_name) AS steam_name, twitch_game_id, rawg_id,
    coalesce(m.is_active, true) AS is_active, TIMESTAMPTZ '2025-03-31 21:05:00+00' AS updated_at,
    CASE WHEN m.is_active IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM listed LEFT JOIN game_mapping AS m USING (steam_appid)
UNION ALL BY NAME
SELECT *, 'untouched' AS action FROM game_mapping ANTI JOIN listed USING (steam_appid)
