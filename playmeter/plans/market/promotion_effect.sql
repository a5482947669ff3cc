WITH snapshots AS (SELECT DISTINCT ON (steam_appid, collected_at) * FROM price_snapshots ORDER BY snapshot_id DESC),
priced AS (
    SELECT e.steam_appid, player_count,
        CASE WHEN s.collected_at >= e.collected_at - INTERVAL 48 HOURS THEN discount_percent > 0 END AS on_sale
    FROM player_events AS e
    ASOF LEFT JOIN snapshots AS s ON s.steam_appid = e.steam_appid AND e.collected_at >= s.collected_at
)
SELECT steam_appid, count(*) FILTER (on_sale) AS discounted_events, count(*) FILTER (NOT on_sale) AS regular_events,
    count(*) - count(on_sale) AS unpriced_events, avg(player_count) FILTER (on_sale) AS discounted_avg,
    avg(player_count) FILTER (NOT on_sale) AS regular_avg, discounted_avg / nullif(regular_avg, 0) AS uplift
FROM priced GROUP BY steam_appid
