WITH
-- include plans/warehouse/daily.sql
, played AS (
    SELECT day, genre, count(*) AS titles, sum(avg_player_count) AS players
    FROM player_days JOIN game_mapping USING (steam_appid) WHERE is_active GROUP BY ALL
),
watched AS (
    SELECT day, genre, count(*) AS categories, sum(avg_viewer_count) AS viewers
    FROM (
        SELECT DISTINCT ON (day, genre, twitch_game_id) day, genre, avg_viewer_count
        FROM viewer_days JOIN game_mapping USING (steam_appid)
        WHERE is_active AND twitch_game_id IS NOT NULL
        ORDER BY avg_viewer_count DESC)
    GROUP BY ALL
)
SELECT coalesce(p.day, w.day) AS day, coalesce(p.genre, w.genre) AS genre, coalesce(titles, 0) AS titles, players,
    coalesce(categories, 0) AS categories, viewers,
    (round(1000 * (100 * players)::HUGEINT / nullif(sum((100 * players)::HUGEINT) OVER (PARTITION BY p.day), 0))
        / 10)::DECIMAL(14, 1) AS player_share_pct
FROM played AS p FULL JOIN watched AS w ON p.day = w.day AND p.genre IS NOT DISTINCT FROM w.genre
