SELECT alert_id, 'opening' AS kind, rule, strftime(timezone('Europe/Paris', opened_at), '%d/%m %H:%M') AS local_time,
    message.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') AS escaped_message,
    NULL AS duration_text
FROM alerts WHERE severity = 'critique' AND resolved_at IS NULL AND notified_at IS NULL
UNION ALL
SELECT alert_id, 'closing', rule, strftime(timezone('Europe/Paris', resolved_at), '%d/%m %H:%M'), NULL,
    CASE WHEN lasted < 120 THEN lasted || ' min' ELSE printf('%d h %02d', lasted // 60, lasted % 60) END
FROM (SELECT *, floor((epoch_us(resolved_at) - epoch_us(opened_at)) / 6e7)::BIGINT AS lasted FROM alerts)
WHERE resolved_at IS NOT NULL AND notified_at IS NOT NULL AND resolution_notified_at IS NULL
