SELECT component, count(*) AS runs, count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'failed') AS failures, count(*) FILTER (status = 'started') AS unfinished,
    (round(1000 * successes / runs) / 10)::DECIMAL(4, 1) AS success_pct,
    (round(sum(epoch_us(ended_at) - epoch_us(started_at)) / (count(ended_at) * 10000)) / 100)::DECIMAL(16, 2)
        AS mean_duration_s,
    max(started_at) AS last_started_at
FROM job_runs WHERE started_at > TIMESTAMPTZ '2025-03-30 21:05:00+00' GROUP BY component
