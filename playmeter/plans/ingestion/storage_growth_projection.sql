SELECT source, count(*) AS calls, count(DISTINCT timezone('UTC', collected_at)::DATE) AS days,
    sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
    max(coalesce(strlen(payload), 0)) AS max_payload_bytes,
    payload_bytes / calls AS mean_payload_bytes, payload_bytes / days * 365 / 1048576 AS mib_per_year
FROM api_calls GROUP BY source
