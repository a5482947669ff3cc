WITH
-- include sources/answers.sql
,
readings AS (
    SELECT steam_appid, unified_name, genre, collected_at, players
    FROM faults JOIN game_mapping ON identifier = steam_appid::VARCHAR
    WHERE source = 'steam_player_count' AND cause IS NULL AND is_active AND players BETWEEN 0 AND 2147483647
    QUALIFY row_number() OVER (PARTITION BY steam_appid, collected_at ORDER BY call_id) = 1
),
days AS (
    SELECT steam_appid AS id, unified_name, genre, timezone('UTC', collected_at)::DATE AS day,
        (round(100 * sum(players) / count(*)) / 100)::DECIMAL(12, 2) AS avg_player_count
    FROM readings GROUP BY ALL
),
-- include plans/warehouse/ranking.sql
SELECT id AS steam_appid, * EXCLUDE (id, cents) FROM standings WHERE day = (SELECT max(day) FROM days)
