-- Shared part: the standing of each row of "days" (id, genre, day, avg_player_count).
standings AS (
    SELECT *,
        (round(sum(cents) OVER week / count(cents) OVER week) / 100)::DECIMAL(12, 2) AS trailing_mean,
        (rank() OVER (PARTITION BY day, genre ORDER BY cents DESC NULLS LAST))::INTEGER AS genre_rank,
        (round(1000 * cents / nullif(sum(cents) OVER (PARTITION BY day, genre), 0)) / 10)::DECIMAL(18, 1)
            AS genre_share_pct
    FROM (SELECT *, (avg_player_count * 100)::BIGINT AS cents FROM days)
    WINDOW week AS (PARTITION BY id ORDER BY day ROWS 6 PRECEDING)
)
