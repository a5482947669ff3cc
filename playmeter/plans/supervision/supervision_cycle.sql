WITH
-- include plans/supervision/gauges.sql
,
expected AS (
-- include plans/supervision/silent_components.sql
),
rules(rule, severity, value, beyond) AS (
    SELECT 'fraicheur_frequentation', 'critique', age, age > 90 FROM gauges
    UNION ALL SELECT 'retard_entrepot_gold', 'critique', delay, delay > 1 FROM gauges
    UNION ALL SELECT 'completude_collecte', 'avertissement', coverage, coverage < 100 FROM gauges
    UNION ALL SELECT 'latence_p95', 'avertissement', p95, p95 > 300 FROM gauges
    UNION ALL SELECT 'composant_muet', 'avertissement', count(*), count(*) > 0 FROM expected WHERE silent
    UNION ALL
    SELECT 'echecs_composants', 'critique', count(*), count(*) > 0
    FROM job_runs WHERE status = 'failed' AND started_at > TIMESTAMPTZ '2025-03-30 21:05:00+00'
)
SELECT rule, severity, value::DECIMAL(18, 2) AS value, coalesce(beyond, true) AS fired,
    CASE WHEN rule IN (SELECT rule FROM alerts WHERE resolved_at IS NULL)
        THEN if(fired, 'still_open', 'resolved') ELSE if(fired, 'opened', 'nominal') END AS outcome
FROM rules
