SELECT *, (rank() OVER (ORDER BY hours_used DESC))::INTEGER AS usage_rank
FROM (
    SELECT component, count(*) AS runs,
        (round(coalesce(sum(epoch_us(ended_at) - epoch_us(started_at)), 0) / 360000) / 10000)::DECIMAL(20, 4)
            AS hours_used,
        coalesce(sum(records_written), 0)::BIGINT AS records_written,
        timezone('UTC', min(started_at))::DATE AS first_day, timezone('UTC', max(started_at))::DATE AS last_day
    FROM job_runs GROUP BY component
)
