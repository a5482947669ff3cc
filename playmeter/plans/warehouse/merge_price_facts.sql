WITH
-- include plans/warehouse/daily.sql
,
snapshots AS (SELECT DISTINCT ON (steam_appid, collected_at) * FROM price_snapshots ORDER BY snapshot_id DESC),
offered AS (SELECT *, 'store-1' AS store_id FROM snapshots JOIN game_titles USING (steam_appid))
SELECT coalesce(f.price_id, md5(concat_ws('|', 'price', game_id, store_id, epoch_us(collected_at)))) AS price_id,
    game_id, store_id, collected_at, price_final AS price, coalesce(f.currency, offered.currency) AS currency,
    discount_percent > 0 AS promotion_flag, CASE WHEN f.price_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM offered LEFT JOIN fact_prices AS f USING (game_id, store_id, collected_at)
UNION ALL BY NAME
SELECT *, 'untouched' AS action FROM fact_prices ANTI JOIN offered USING (game_id, store_id, collected_at)
