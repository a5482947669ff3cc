WITH
-- include sources/answers.sql
,
offers AS (
    SELECT steam_appid, collected_at, final_cents, coalesce(initial_cents, final_cents) AS full_cents,
        coalesce(discount, 0) AS rebate, coalesce(money, 'EUR') AS currency
    FROM faults JOIN game_mapping ON identifier = steam_appid::VARCHAR
    WHERE source = 'steam_appdetails' AND cause IS NULL AND rebate BETWEEN 0 AND 100
        AND final_cents BETWEEN 0 AND 9999999999 AND full_cents BETWEEN 0 AND 9999999999
    QUALIFY row_number() OVER (PARTITION BY steam_appid, collected_at ORDER BY call_id) = 1
)
SELECT steam_appid, collected_at, price_final, price_initial, discount_percent, currency, false AS inserted
FROM price_snapshots
UNION ALL
SELECT steam_appid, collected_at, (final_cents * 0.01)::DECIMAL(10, 2), (full_cents * 0.01)::DECIMAL(10, 2),
    rebate::INTEGER, currency, true
FROM offers ANTI JOIN price_snapshots USING (steam_appid, collected_at)
