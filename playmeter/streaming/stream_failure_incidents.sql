WITH failed AS (
    SELECT *, coalesce(started_at > lag(started_at) OVER history + INTERVAL 24 HOURS, true) AS opens
    FROM job_runs WHERE status = 'failed'
    WINDOW history AS (PARTITION BY component ORDER BY started_at, run_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY component ORDER BY started_at, run_id) AS incident FROM failed
)
SELECT component, min(started_at) AS opened_at, max(started_at) AS last_failure_at, count(*) AS failures,
    first(error_message ORDER BY started_at, run_id) AS first_error,
    CASE WHEN last_failure_at <= TIMESTAMPTZ '2025-03-30 21:05:00+00'
        THEN last_failure_at + INTERVAL 24 HOURS END AS resolved_at
FROM numbered GROUP BY component, incident
