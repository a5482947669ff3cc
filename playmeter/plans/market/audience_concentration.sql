WITH
-- include sources/answers.sql
,
firsts AS (
    FROM answers WHERE source = 'twitch_viewers' AND items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY identifier, collected_at ORDER BY call_id) = 1
)
SELECT identifier AS twitch_game_id, timezone('UTC', collected_at)::DATE AS day, count(*) AS answers,
    count(*) FILTER (cut_short) AS truncated_answers, sum(len(items))::BIGINT AS streams,
    sum(audience)::BIGINT AS viewers, sum(coalesce(list_max(audiences), 0))::BIGINT AS top_stream_viewers,
    (round(1000 * top_stream_viewers / nullif(viewers, 0)) / 10)::DECIMAL(14, 1) AS top_stream_pct
FROM firsts GROUP BY twitch_game_id, day
