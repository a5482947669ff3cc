WITH games AS (
    FROM dim_games
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY gold_loaded_at DESC, unified_name, genre NULLS LAST) = 1
),
days AS (
    SELECT game_id AS id, unified_name, genre, day, max(avg_player_count) AS avg_player_count
    FROM fact_popularity JOIN games USING (game_id) GROUP BY ALL
),
-- include plans/warehouse/ranking.sql
SELECT id AS game_id, * EXCLUDE (id, cents) FROM standings WHERE day = (SELECT max(day) FROM days)
