WITH extents(layer, table_name, table_rows, first_at, last_at) AS (
    SELECT 'raw', 'panel_files', count(*), NULL, NULL FROM panel_files
    UNION ALL SELECT 'raw', 'api_calls', count(*), min(collected_at), max(collected_at) FROM api_calls
    UNION ALL SELECT 'raw', 'topic_messages', count(*), min(published_at), max(published_at) FROM topic_messages
    -- Until a job has run, there is no archive and only the one known store.
    UNION ALL SELECT 'bronze', 'raw_archive', 0, NULL, NULL
    UNION ALL SELECT 'gold', 'dim_stores', 1, NULL, NULL
    UNION ALL SELECT 'silver', 'game_mapping', count(*), NULL, NULL FROM game_mapping
    UNION ALL SELECT 'silver', 'player_events', count(*), min(collected_at), max(collected_at) FROM player_events
    UNION ALL SELECT 'silver', 'viewer_events', count(*), min(collected_at), max(collected_at) FROM viewer_events
    UNION ALL SELECT 'silver', 'price_snapshots', count(*), min(collected_at), max(collected_at) FROM price_snapshots
    UNION ALL SELECT 'gold', 'dim_games', count(*), NULL, NULL FROM dim_games
    UNION ALL SELECT 'gold', 'fact_popularity', count(*),
        timezone('UTC', min(day)::TIMESTAMP), timezone('UTC', max(day)::TIMESTAMP) FROM fact_popularity
    UNION ALL SELECT 'gold', 'fact_prices', count(*), min(collected_at), max(collected_at) FROM fact_prices
    UNION ALL SELECT 'operations', 'job_runs', count(*), min(started_at), max(started_at) FROM job_runs
    UNION ALL SELECT 'operations', 'alerts', count(*), NULL, NULL FROM alerts
)
SELECT layer, table_name, table_rows,
    timezone('UTC', first_at)::DATE AS first_day, timezone('UTC', last_at)::DATE AS last_day
FROM extents
