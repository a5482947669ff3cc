WITH
-- include plans/warehouse/daily.sql
,
offers AS (SELECT *, timezone('UTC', collected_at)::DATE AS day FROM price_snapshots),
titles AS (
    SELECT *, NOT EXISTS (FROM dim_games AS d WHERE d.steam_appid = m.steam_appid) AS new_game
    FROM game_mapping AS m
)
SELECT steam_appid, day, avg_player_count, max_player_count, avg_viewer_count, max_viewer_count, new_game,
    count(*) FILTER (price_final > 0) AS prices_promoted, min(price_final) FILTER (price_final > 0) AS lowest_price,
    count(*) FILTER (price_final <= 0) AS prices_refused
FROM player_days JOIN titles USING (steam_appid)
LEFT JOIN viewer_days USING (steam_appid, day) LEFT JOIN offers USING (steam_appid, day)
WHERE day = DATE '2025-03-30' AND (is_active OR NOT new_game)
GROUP BY ALL
