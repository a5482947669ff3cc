WITH
-- include plans/warehouse/daily.sql
,
offered AS (
    SELECT game_id, day, true AS is_offered
    FROM player_days JOIN game_titles USING (steam_appid) SEMI JOIN game_mapping USING (steam_appid)
)
SELECT day, count(*) FILTER (is_held IS NULL) AS inserted, count(*) FILTER (is_held AND is_offered) AS updated,
    count(avg_viewer_count) FILTER (is_offered) AS audience_erased, count(*) AS rows_after,
    count(avg_viewer_count) FILTER (is_offered IS NULL) AS rows_with_audience
FROM (SELECT *, true AS is_held FROM fact_popularity) FULL JOIN offered USING (game_id, day)
GROUP BY day
