WITH pairs AS (SELECT game_id, unified_name, day, avg_player_count FROM dim_games JOIN fact_popularity USING (game_id))
SELECT 'best' AS list_name,
    (row_number() OVER (ORDER BY avg_player_count DESC NULLS LAST, day DESC, game_id, unified_name))::INTEGER
        AS "position", *
FROM pairs QUALIFY "position" <= 3
UNION ALL
SELECT 'latest',
    (row_number() OVER (ORDER BY day DESC, avg_player_count DESC NULLS LAST, game_id, unified_name))::INTEGER
        AS "position", *
FROM pairs QUALIFY "position" <= 5
