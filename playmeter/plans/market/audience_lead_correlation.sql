WITH
-- include plans/warehouse/daily.sql
SELECT steam_appid, (p.day - v.day)::INTEGER AS lag_days, count(*) AS pairs,
    CASE WHEN count(DISTINCT avg_viewer_count) > 1 AND count(DISTINCT avg_player_count) > 1
        THEN corr(avg_viewer_count, avg_player_count) END AS correlation
FROM viewer_days AS v JOIN player_days AS p USING (steam_appid)
WHERE p.day - v.day BETWEEN 0 AND 3
GROUP BY steam_appid, lag_days HAVING pairs >= 7
