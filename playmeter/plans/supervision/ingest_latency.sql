WITH
-- include plans/supervision/gauges.sql
SELECT count(*) AS events, (round(sum(latency) / (count(*) * 10000)) / 100)::DECIMAL(16, 2) AS mean_s,
    (round(max(latency) / 10000) / 100)::DECIMAL(16, 2) AS max_s, (SELECT p95::DECIMAL(16, 2) FROM gauges) AS p95_s
FROM recent
