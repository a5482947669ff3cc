WITH active AS (SELECT * FROM game_mapping WHERE is_active)
SELECT coalesce(d.game_id, md5('game|' || steam_appid)) AS game_id, d.game_id AS previous_game_id, steam_appid,
    a.unified_name, a.genre, a.developer, a.twitch_game_id, metacritic_score,
    TIMESTAMPTZ '2025-03-31 21:05:00+00' AS gold_loaded_at,
    CASE WHEN d.game_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM active AS a LEFT JOIN dim_games AS d USING (steam_appid)
UNION ALL
SELECT game_id, game_id, steam_appid, unified_name, genre, developer, twitch_game_id, metacritic_score,
    gold_loaded_at, 'untouched'
FROM dim_games ANTI JOIN active USING (steam_appid)
