WITH
-- include plans/supervision/gauges.sql
,
banner(element, value, unit, warning, critical) AS (
    SELECT 'fraicheur', age, 'minutes', age > 45, age > 90 FROM gauges
    UNION ALL SELECT 'completude', coverage, 'pourcent', coverage < 100, coverage < 80 FROM gauges
    UNION ALL SELECT 'latence_p95', p95, 'secondes', p95 > 60, p95 > 300 FROM gauges
    UNION ALL SELECT 'retard_gold', delay, 'jours', delay = 1, delay > 1 FROM gauges
    UNION ALL
    SELECT 'alertes_ouvertes', count(*)::DECIMAL(18, 2), 'alertes', count(*) > 0, bool_or(severity = 'critique')
    FROM alerts WHERE resolved_at IS NULL
)
SELECT element, value, unit,
    CASE WHEN value IS NULL THEN 'inconnu' WHEN critical THEN 'critique'
        WHEN warning THEN 'avertissement' ELSE 'nominal' END AS state
FROM banner
