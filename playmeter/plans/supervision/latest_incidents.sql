(SELECT 'alert' AS kind, alert_id AS entry_id, rule AS subject, opened_at AS began_at,
    resolved_at AS ended_at, message AS detail
FROM alerts ORDER BY opened_at DESC, alert_id DESC LIMIT 10)
UNION ALL
(SELECT 'failed_run', run_id, component, started_at, ended_at, error_message
FROM job_runs WHERE status = 'failed' ORDER BY started_at DESC, run_id DESC LIMIT 10)
