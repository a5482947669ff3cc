WITH
-- include sources/answers.sql
SELECT source, count(*) AS calls, count(*) - count(cause) AS usable, count(cause) AS rejects,
    (round(1000 * usable / calls) / 10)::DECIMAL(4, 1) AS usable_pct, max(collected_at) AS last_call_at
FROM faults WHERE attempt = 1 AND collected_at >= TIMESTAMPTZ '2025-03-30 21:05:00+00' GROUP BY source
