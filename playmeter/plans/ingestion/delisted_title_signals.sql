WITH
-- include sources/answers.sql
,
firsts AS (
    SELECT identifier, collected_at, result IS NOT DISTINCT FROM 1 AS good
    FROM answers WHERE source = 'steam_player_count' AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY identifier, collected_at ORDER BY call_id) = 1
),
marked AS (
    SELECT *, NOT bool_or(good) OVER (PARTITION BY identifier ORDER BY collected_at DESC) AS in_streak FROM firsts
)
SELECT identifier, count(*) FILTER (in_streak) AS refusals,
    min(collected_at) FILTER (in_streak) AS refused_since, max(collected_at) AS last_refused_at,
    max(collected_at) FILTER (NOT in_streak) AS last_good_at
FROM marked GROUP BY identifier HAVING refusals >= 3
