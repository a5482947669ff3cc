SELECT grouping(genre) = 1 AS is_total, genre, count(*) AS titles,
    count(DISTINCT developer) AS developers, count(twitch_game_id) AS resolved_titles
FROM game_mapping WHERE is_active GROUP BY ROLLUP (genre)
