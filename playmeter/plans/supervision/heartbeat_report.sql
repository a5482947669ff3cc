WITH found(section, item, alert_id, since, urgent) AS (
    SELECT 'supervision', 'moteur_alertes', NULL, max(started_at), NULL FROM job_runs WHERE component = 'moteur_alertes'
    UNION ALL
    SELECT 'open_alert', rule, alert_id, opened_at, severity = 'critique' FROM alerts WHERE resolved_at IS NULL
    UNION ALL
    SELECT 'overdue', component, NULL, max(started_at), true
    FROM job_runs GROUP BY component HAVING max(started_at) < TIMESTAMPTZ '2025-03-30 19:05:00+00'
)
SELECT section, item, alert_id,
    (epoch_us(TIMESTAMPTZ '2025-03-31 21:05:00+00') - epoch_us(since)) // 60000000 AS age_minutes,
    strftime(timezone('Europe/Paris', since), '%d/%m %H:%M') AS since_local,
    coalesce(urgent, age_minutes > 45, true) AS alarm
FROM found
