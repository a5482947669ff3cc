WITH ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY game_id, store_id ORDER BY collected_at DESC, price, promotion_flag DESC, currency) AS place
    FROM fact_prices
),
regular AS (
    SELECT game_id, store_id, currency, arg_min(price, place) AS regular_price
    FROM ordered WHERE NOT promotion_flag GROUP BY ALL
),
games AS (
    SELECT game_id, first(unified_name ORDER BY gold_loaded_at DESC, unified_name) AS unified_name
    FROM dim_games GROUP BY game_id
)
SELECT game_id, store_id, unified_name, price, currency, collected_at, regular_price
FROM ordered JOIN games USING (game_id) LEFT JOIN regular USING (game_id, store_id, currency)
WHERE place = 1 AND promotion_flag
