WITH
-- include plans/warehouse/daily.sql
,
facts AS (
    SELECT steam_appid, day, avg_player_count AS promoted, true AS has_fact
    FROM fact_popularity JOIN game_titles USING (game_id) WHERE steam_appid IS NOT NULL
),
classed AS (
    SELECT day, max(abs(promoted - avg_player_count)) AS difference,
        CASE WHEN bool_and(coalesce(promoted = avg_player_count, false)) THEN 'matching'
            WHEN bool_or(has_fact) AND count(avg_player_count) > 0 THEN 'differing'
            WHEN count(avg_player_count) > 0 THEN 'not_promoted'
            WHEN bool_or(has_fact) THEN 'gold_only'
            ELSE 'audience_only'
        END AS fate
    FROM player_days FULL JOIN viewer_days USING (steam_appid, day) FULL JOIN facts USING (steam_appid, day)
    GROUP BY steam_appid, day
)
SELECT day, count(*) FILTER (fate = 'matching') AS matching, count(*) FILTER (fate = 'differing') AS differing,
    count(*) FILTER (fate = 'not_promoted') AS not_promoted, count(*) FILTER (fate = 'gold_only') AS gold_only,
    count(*) FILTER (fate = 'audience_only') AS audience_only, max(difference)::DECIMAL(14, 2) AS max_abs_difference
FROM classed GROUP BY day
