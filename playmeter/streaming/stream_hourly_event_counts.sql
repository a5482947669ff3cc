SELECT timezone('UTC', date_trunc('hour', timezone('UTC', collected_at))) AS hour_start, count(*) AS events,
    count(*) FILTER (latency > 300000000) AS late_events,
    (round(max(latency) / 10000) / 100)::DECIMAL(16, 2) AS max_latency_s
FROM (SELECT *, epoch_us(ingested_at) - epoch_us(collected_at) AS latency FROM player_events)
GROUP BY ALL
