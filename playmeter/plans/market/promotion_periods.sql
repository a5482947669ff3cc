WITH ordered AS (
    SELECT *, count(*) FILTER (discount_percent <= 0) OVER history AS regulars,
        lag(price_final) OVER history AS previous_price, lead(collected_at) OVER history AS next_at
    FROM price_snapshots
    WINDOW history AS (PARTITION BY steam_appid ORDER BY collected_at, snapshot_id)
)
SELECT steam_appid, min(collected_at) AS started_at, max(collected_at) AS last_seen_at,
    last(next_at ORDER BY collected_at, snapshot_id) AS ended_at, count(*) AS snapshots,
    max(discount_percent) AS max_discount_percent, min(price_final) AS lowest_price,
    first(previous_price ORDER BY collected_at, snapshot_id) AS price_before
FROM ordered WHERE discount_percent > 0 GROUP BY steam_appid, regulars
