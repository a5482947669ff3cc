WITH
-- include plans/warehouse/daily.sql
,
offered AS (
    SELECT game_id, day, avg_player_count, max_player_count, avg_viewer_count, max_viewer_count
    FROM player_days LEFT JOIN viewer_days USING (steam_appid, day)
    JOIN game_titles USING (steam_appid) SEMI JOIN game_mapping USING (steam_appid)
)
SELECT offered.*, CASE WHEN f.game_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM offered LEFT JOIN fact_popularity AS f ON f.game_id = offered.game_id AND f.day = offered.day
UNION ALL
SELECT *, 'untouched' FROM fact_popularity ANTI JOIN offered USING (game_id, day)
