WITH
-- include plans/warehouse/daily.sql
,
days AS (
    SELECT steam_appid AS id, day, genre, avg_player_count
    FROM player_days JOIN game_mapping USING (steam_appid) WHERE is_active
),
-- include plans/warehouse/ranking.sql
SELECT id AS steam_appid, * EXCLUDE (id, cents),
    lag(genre_rank) OVER (PARTITION BY id ORDER BY day) - genre_rank AS rank_gain
FROM standings
