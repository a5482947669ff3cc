WITH
-- include plans/supervision/gauges.sql
,
checks(check_name, value, titles, top_status, passed) AS (
    SELECT 'player_rows', count(*), count(DISTINCT steam_appid), NULL, count(*) > 0
    FROM player_events WHERE ingested_at >= TIMESTAMPTZ '2025-03-31 20:55:00+00'
    UNION ALL
    SELECT 'viewer_rows', count(*), count(DISTINCT steam_appid), NULL, true
    FROM viewer_events WHERE ingested_at >= TIMESTAMPTZ '2025-03-31 20:55:00+00'
    UNION ALL
    SELECT 'freshness', age, NULL, NULL, coalesce(age <= 90, false) FROM gauges
    UNION ALL
    SELECT name, count(run_id), NULL, max(status), count(run_id) > 0
    FROM (VALUES ('steam_producer'), ('kafka_to_postgres')) AS expected(name)
    LEFT JOIN job_runs ON component = name AND started_at >= TIMESTAMPTZ '2025-03-31 20:55:00+00'
    GROUP BY name
)
SELECT * REPLACE (value::DECIMAL(18, 1) AS value) FROM checks
