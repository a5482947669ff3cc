SELECT alert_id, (row_number() OVER (ORDER BY severity <> 'critique', opened_at, alert_id))::INTEGER AS "position",
    rule, severity, opened_at,
    (epoch_us(TIMESTAMPTZ '2025-03-31 21:05:00+00') - epoch_us(opened_at)) // 60000000 AS age_minutes,
    bool_or(severity = 'critique') OVER () AS escalate
FROM alerts WHERE resolved_at IS NULL
