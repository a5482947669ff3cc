WITH dim_stores(store_id, name, source_type) AS (VALUES ('store-1', 'Steam', 'api')),
per_table(table_name, results) AS (
    SELECT 'dim_games', MAP {
        'not_null game_id': count(*) - count(game_id),
        'not_null unified_name': count(*) - count(unified_name),
        'unique game_id': count(DISTINCT game_id) FILTER (same_id > 1),
        'unique steam_appid': count(DISTINCT steam_appid) FILTER (same_title > 1),
        'range metacritic_score': count(*) FILTER (metacritic_score NOT BETWEEN 0 AND 100)}
    FROM (SELECT *, count(*) OVER (PARTITION BY game_id) AS same_id,
        count(*) OVER (PARTITION BY steam_appid) AS same_title FROM dim_games)
    UNION ALL
    SELECT 'dim_stores', MAP {
        'not_null store_id': count(*) - count(store_id),
        'not_null name': count(*) - count(name),
        'unique store_id': count(store_id) - count(DISTINCT store_id),
        'unique name': count(name) - count(DISTINCT name),
        'accepted source_type': count(*) FILTER (source_type NOT IN ('api', 'scraping'))}
    FROM dim_stores
    UNION ALL
    SELECT 'fact_prices', MAP {
        'not_null price_id': count(*) - count(price_id),
        'not_null game_id': count(*) - count(game_id),
        'not_null store_id': count(*) - count(store_id),
        'not_null price': count(*) - count(price),
        'not_null currency': count(*) - count(currency),
        'unique price_id': count(DISTINCT price_id) FILTER (same_id > 1),
        'parent game_id': count(*) FILTER (game_id NOT IN (SELECT game_id FROM dim_games)),
        'parent store_id': count(*) FILTER (store_id NOT IN (SELECT store_id FROM dim_stores)),
        'range price': count(*) FILTER (price <= 0),
        'grain game_id,store_id,collected_at': count(DISTINCT (game_id, store_id, collected_at)) FILTER (same_key > 1)}
    FROM (SELECT *, count(*) OVER (PARTITION BY price_id) AS same_id,
        count(*) OVER (PARTITION BY game_id, store_id, collected_at) AS same_key FROM fact_prices)
    UNION ALL
    SELECT 'fact_popularity', MAP {
        'not_null game_id': count(*) - count(game_id),
        'not_null day': count(*) - count(day),
        'parent game_id': count(*) FILTER (game_id NOT IN (SELECT game_id FROM dim_games)),
        'range avg_player_count': count(*) FILTER (avg_player_count < 0),
        'grain game_id,day': count(DISTINCT (game_id, day)) FILTER (same_key > 1)}
    FROM (SELECT *, count(*) OVER (PARTITION BY game_id, day) AS same_key FROM fact_popularity)
    UNION ALL
    SELECT 'dashboard', MAP {
        'not_null game_id': count(*) - count(game_id),
        'not_null day': count(*) - count(day),
        'not_null unified_name': count(*) - count(unified_name),
        'grain game_id,day': count(DISTINCT (game_id, day)) FILTER (same_key > 1)}
    FROM (SELECT *, count(*) OVER (PARTITION BY game_id, day) AS same_key
        FROM dim_games JOIN fact_popularity USING (game_id))
)
SELECT table_name, split_part(result.key, ' ', 1) AS rule, split_part(result.key, ' ', 2) AS column_name,
    result.value AS violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT table_name, unnest(map_entries(results)) AS result FROM per_table)
