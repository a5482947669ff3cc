-- Shared part: the violations of each integrity check.
integrity(check_name, table_rows, violations) AS (
    SELECT 'game_name_null', count(*), count(*) - count(unified_name) FROM dim_games
    UNION ALL
    SELECT 'appid_repeated', count(*), (SELECT count(*) FROM
        (SELECT 1 FROM dim_games GROUP BY steam_appid HAVING count(*) > 1)) FROM dim_games
    UNION ALL
    SELECT 'score_out_of_range', count(*), count(*) FILTER (metacritic_score NOT BETWEEN 0 AND 100) FROM dim_games
    UNION ALL
    SELECT 'price_not_positive', count(*), count(*) FILTER (price <= 0) FROM fact_prices
    UNION ALL
    SELECT 'price_orphan', count(*), count(*) FILTER (game_id NOT IN (SELECT game_id FROM dim_games))
    FROM fact_prices
    UNION ALL
    SELECT 'popularity_orphan', count(*), count(*) FILTER (game_id NOT IN (SELECT game_id FROM dim_games))
    FROM fact_popularity
    UNION ALL
    SELECT 'popularity_grain_repeated', count(*), (SELECT count(*) FROM
        (SELECT 1 FROM fact_popularity GROUP BY game_id, day HAVING count(*) > 1)) FROM fact_popularity
    UNION ALL
    SELECT 'popularity_negative', count(*), count(*) FILTER (avg_player_count < 0) FROM fact_popularity
)
