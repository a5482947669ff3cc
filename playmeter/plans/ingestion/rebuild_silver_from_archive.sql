WITH
-- include sources/answers.sql
,
figures AS (
    SELECT source, steam_appid, collected_at, call_id, players::DECIMAL(22, 2) AS recomputed
    FROM faults JOIN game_mapping ON identifier = steam_appid::VARCHAR
    WHERE source = 'steam_player_count' AND cause IS NULL AND players BETWEEN 0 AND 2147483647
    UNION ALL
    SELECT source, steam_appid, collected_at, call_id, audience
    FROM faults JOIN game_mapping ON identifier = twitch_game_id
    WHERE source = 'twitch_viewers' AND audience BETWEEN 0 AND 2147483647
    UNION ALL
    SELECT source, steam_appid, collected_at, call_id, final_cents * 0.01
    FROM faults JOIN game_mapping ON identifier = steam_appid::VARCHAR
    WHERE source = 'steam_appdetails' AND cause IS NULL AND final_cents BETWEEN 0 AND 9999999999
        AND coalesce(discount, 0) BETWEEN 0 AND 100
),
held(source, steam_appid, collected_at, figure) AS (
    SELECT 'steam_player_count', steam_appid, collected_at, player_count FROM player_events
    UNION ALL SELECT 'twitch_viewers', steam_appid, collected_at, viewer_count FROM viewer_events
    UNION ALL SELECT 'steam_appdetails', steam_appid, collected_at, price_final FROM price_snapshots
)
SELECT source, steam_appid, collected_at, recomputed, figure::DECIMAL(22, 2) AS stored,
    CASE WHEN figure IS NULL THEN 'missing' WHEN figure = recomputed THEN 'match' ELSE 'differs' END AS outcome
FROM figures LEFT JOIN held USING (source, steam_appid, collected_at)
QUALIFY row_number() OVER (PARTITION BY source, steam_appid, collected_at ORDER BY call_id, figure) = 1
