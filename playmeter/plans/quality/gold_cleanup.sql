WITH ids AS (
    SELECT game_id, coalesce('title ' || min(steam_appid), 'game ' || game_id) AS identity
    FROM dim_games GROUP BY game_id
),
facts(table_name, sound, grain) AS (
    SELECT 'dim_games', true, [identity] FROM dim_games JOIN ids USING (game_id)
    UNION ALL
    SELECT 'fact_popularity', identity IS NOT NULL AND coalesce(avg_player_count, 0) >= 0, [identity, day::VARCHAR]
    FROM fact_popularity LEFT JOIN ids USING (game_id)
    UNION ALL
    SELECT 'fact_prices', identity IS NOT NULL AND store_id = 'store-1' AND price > 0,
        [identity, epoch_us(collected_at)::VARCHAR]
    FROM fact_prices LEFT JOIN ids USING (game_id)
)
SELECT table_name, count(sound) AS rows_before, count(*) FILTER (NOT sound) AS set_aside,
    count(*) FILTER (sound) - count(DISTINCT grain) FILTER (sound) AS merged,
    count(DISTINCT grain) FILTER (sound) AS rows_after,
    if(table_name = 'dim_games', (SELECT count(*) FROM dim_games WHERE metacritic_score NOT BETWEEN 0 AND 100), 0)
        AS values_cleared
FROM (VALUES ('dim_games'), ('fact_popularity'), ('fact_prices')) AS cleaned(table_name)
LEFT JOIN facts USING (table_name)
GROUP BY table_name
