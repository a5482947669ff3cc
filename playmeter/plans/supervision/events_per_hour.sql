SELECT timezone('UTC', date_trunc('hour', timezone('UTC', collected_at))) AS hour_start, count(*) AS events
FROM player_events
WHERE collected_at BETWEEN TIMESTAMPTZ '2025-03-30 21:05:00+00' AND TIMESTAMPTZ '2025-03-31 21:05:00+00'
GROUP BY ALL
