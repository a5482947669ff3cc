WITH ticks AS (
    SELECT unnest(generate_series(
        TIMESTAMPTZ '2025-03-05 00:00:00+00', TIMESTAMPTZ '2025-03-31 21:00:00+00', INTERVAL 1 HOUR)) AS evaluated_at
),
counted AS (
    SELECT evaluated_at, count(DISTINCT steam_appid) AS collected_titles,
        (round(1000 * collected_titles / (SELECT nullif(count(*), 0) FROM game_mapping WHERE is_active)) / 10)
            ::DECIMAL(14, 1) AS completeness_pct
    FROM ticks
    LEFT JOIN player_events ON collected_at > evaluated_at - INTERVAL 24 HOURS AND collected_at <= evaluated_at
    GROUP BY evaluated_at
)
SELECT *,
    CASE WHEN completeness_pct IS NULL THEN 'inconnu' WHEN completeness_pct < 80 THEN 'critique'
        WHEN completeness_pct < 100 THEN 'avertissement' ELSE 'nominal' END AS state
FROM counted
