SELECT component, window_hours,
    count(*) FILTER (started_at > TIMESTAMPTZ '2025-03-31 21:05:00+00' - to_hours(window_hours)) AS runs_in_window,
    runs_in_window = 0 AS silent, max(started_at) AS last_started_at
FROM (VALUES ('steam_producer', 24), ('kafka_to_postgres', 24), ('steam_prices', 26), ('snowpark_promotion', 26))
    AS expected(component, window_hours)
LEFT JOIN job_runs USING (component)
GROUP BY component, window_hours
