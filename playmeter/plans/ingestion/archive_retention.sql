WITH calls AS (
    SELECT *, coalesce(strlen(payload), 0) AS size,
        source = 'twitch_viewers' AND collected_at < TIMESTAMPTZ '2025-03-30 21:05:00+00'
        OR source = 'steam_appdetails' AND collected_at < TIMESTAMPTZ '2025-03-26 21:05:00+00' AS expired
    FROM api_calls
)
SELECT source, timezone('UTC', collected_at)::DATE AS day,
    count(*) FILTER (NOT expired) AS kept_rows, count(*) FILTER (expired) AS expired_rows,
    coalesce(sum(size) FILTER (NOT expired), 0)::BIGINT AS kept_bytes,
    coalesce(sum(size) FILTER (expired), 0)::BIGINT AS freed_bytes
FROM calls GROUP BY ALL
