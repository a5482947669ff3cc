SELECT source, timezone('UTC', date_trunc('hour', timezone('UTC', collected_at))) AS hour_start,
    count(*) AS received, count(*) FILTER (kept) AS archived, count(call_error) FILTER (kept) AS failed,
    coalesce(sum(strlen(payload)) FILTER (kept), 0)::BIGINT AS payload_bytes
FROM (SELECT *, call_id = min(call_id) OVER (PARTITION BY source, identifier, collected_at) AS kept FROM api_calls)
GROUP BY ALL
