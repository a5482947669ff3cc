SELECT problem, game_id, steam_appid, store_id, day, collected_at, row_count
FROM (
    SELECT 'game_repeated' AS problem, game_id, count(*) AS row_count FROM dim_games GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'appid_repeated' AS problem, steam_appid, count(steam_appid) AS row_count FROM dim_games GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'popularity_repeated' AS problem, game_id, day, count(*) AS row_count FROM fact_popularity GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'price_repeated' AS problem, game_id, store_id, collected_at, count(*) AS row_count
    FROM fact_prices GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'popularity_orphan' AS problem, game_id, count(*) AS row_count
    FROM fact_popularity ANTI JOIN dim_games USING (game_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'price_orphan' AS problem, game_id, count(*) AS row_count
    FROM fact_prices ANTI JOIN dim_games USING (game_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'store_orphan' AS problem, store_id, count(*) AS row_count
    FROM fact_prices WHERE store_id <> 'store-1' GROUP BY ALL
)
WHERE row_count > 1 OR problem LIKE '%orphan'
