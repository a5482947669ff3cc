WITH titles AS (SELECT steam_appid, genre FROM game_mapping WHERE is_active AND genre IS NOT NULL),
priced AS (
    SELECT steam_appid, timezone('UTC', collected_at)::DATE AS day, max(discount_percent) > 0 AS on_sale
    FROM price_snapshots GROUP BY ALL
),
launches AS (
    SELECT steam_appid, day AS launch_day FROM priced
    QUALIFY on_sale AND NOT lag(on_sale) OVER (PARTITION BY steam_appid ORDER BY day)
),
readings AS (
    SELECT steam_appid, launch_day, player_count, timezone('UTC', collected_at)::DATE < launch_day AS earlier
    FROM player_events JOIN (SELECT DISTINCT launch_day FROM launches)
        ON timezone('UTC', collected_at)::DATE BETWEEN launch_day - 7 AND launch_day + 6
),
weeks AS (
    SELECT steam_appid, genre, launch_day,
        (round(100 * sum(player_count) FILTER (earlier) / count_if(earlier)) / 100)::DECIMAL(12, 2) AS mean_before,
        (round(100 * sum(player_count) FILTER (NOT earlier) / count_if(NOT earlier)) / 100)::DECIMAL(12, 2) AS mean_after
    FROM readings JOIN titles USING (steam_appid)
    GROUP BY ALL HAVING bool_or(earlier) AND NOT bool_and(earlier)
),
rivals AS (
    FROM weeks AS w WHERE NOT EXISTS (
        FROM priced AS p WHERE p.steam_appid = w.steam_appid AND on_sale AND day BETWEEN launch_day - 7 AND launch_day + 6
    )
)
SELECT l.steam_appid, launch_day,
    row_number() OVER (
        PARTITION BY l.steam_appid, launch_day ORDER BY abs(l.mean_before - r.mean_before), r.steam_appid
    )::INTEGER AS position,
    r.steam_appid AS rival_appid, l.mean_before AS players_before, l.mean_after AS players_after,
    r.mean_before AS rival_before, r.mean_after AS rival_after
FROM (FROM weeks JOIN launches USING (steam_appid, launch_day)) AS l JOIN rivals AS r USING (genre, launch_day)
QUALIFY position <= 5
