WITH played AS (
    SELECT steam_appid, timezone('UTC', collected_at)::DATE AS day, ln(1 + greatest(avg(player_count), 0)) AS y
    FROM player_events GROUP BY ALL
),
offered AS (
    SELECT steam_appid, timezone('UTC', collected_at)::DATE AS day, max(discount_percent) AS rebate
    FROM price_snapshots GROUP BY ALL
),
centred AS (
    SELECT steam_appid, genre, (rebate - avg(rebate) OVER title) / 100 AS dx, y - avg(y) OVER title AS dy
    FROM played JOIN offered USING (steam_appid, day) JOIN game_mapping USING (steam_appid)
    WINDOW title AS (PARTITION BY steam_appid)
)
SELECT genre, count(DISTINCT steam_appid) AS titles, count(*) AS observations,
    sum(dx * dy) / nullif(sum(dx * dx), 0) AS slope, exp(slope / 2) AS half_price_factor
FROM centred GROUP BY genre
