WITH
-- include sources/answers.sql
SELECT source, timezone('UTC', collected_at)::DATE AS day, cause, count(*) AS calls,
    count(DISTINCT identifier) AS identifiers, min(collected_at) AS first_at, max(collected_at) AS last_at
FROM faults WHERE cause IS NOT NULL GROUP BY ALL
