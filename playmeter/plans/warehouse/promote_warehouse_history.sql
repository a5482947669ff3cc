WITH
-- include plans/warehouse/daily.sql
,
active AS (SELECT steam_appid FROM game_mapping WHERE is_active),
new_games AS (SELECT 'new ' || steam_appid AS game_id, steam_appid FROM active ANTI JOIN dim_games USING (steam_appid)),
games AS (FROM game_titles UNION ALL FROM new_games),
popularity AS (FROM player_days JOIN games USING (steam_appid) SEMI JOIN game_mapping USING (steam_appid)),
prices AS (
    SELECT DISTINCT game_id, 'store-1' AS store_id, collected_at FROM price_snapshots JOIN games USING (steam_appid)
)
SELECT table_name, inserted, updated, inserted + rows_before AS rows_after
FROM (VALUES
    ('dim_games', (SELECT count(*) FROM new_games),
        (SELECT count(*) FROM dim_games SEMI JOIN active USING (steam_appid)), (SELECT count(*) FROM dim_games)),
    ('dim_stores', 1, 0, 0),
    ('fact_popularity', (SELECT count(*) FROM popularity ANTI JOIN fact_popularity USING (game_id, day)),
        (SELECT count(*) FROM fact_popularity SEMI JOIN popularity USING (game_id, day)),
        (SELECT count(*) FROM fact_popularity)),
    ('fact_prices', (SELECT count(*) FROM prices ANTI JOIN fact_prices USING (game_id, store_id, collected_at)),
        (SELECT count(*) FROM fact_prices SEMI JOIN prices USING (game_id, store_id, collected_at)),
        (SELECT count(*) FROM fact_prices))
) AS merges(table_name, inserted, updated, rows_before)
