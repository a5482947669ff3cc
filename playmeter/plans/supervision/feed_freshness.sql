SELECT feed, max(collected_at) AS last_collected_at,
    (round((epoch_us(TIMESTAMPTZ '2025-03-31 21:05:00+00') - epoch_us(last_collected_at)) / 6e6) / 10)
        ::DECIMAL(14, 1) AS age_minutes,
    count(*) FILTER (collected_at > TIMESTAMPTZ '2025-03-30 21:05:00+00') AS events_24h
FROM (VALUES ('frequentation'), ('tarification')) AS feeds(feed)
LEFT JOIN (
    SELECT 'frequentation' AS feed, collected_at FROM player_events
    UNION ALL SELECT 'tarification', collected_at FROM price_snapshots
) USING (feed)
GROUP BY feed
