WITH spans AS (
    SELECT *, epoch_us(resolved_at) - epoch_us(opened_at) AS lasted,
        epoch_us(notified_at) - epoch_us(opened_at) AS waited,
        epoch_us(TIMESTAMPTZ '2025-03-31 21:05:00+00') - epoch_us(opened_at) AS age
    FROM alerts
)
SELECT rule, count(*) AS incidents, count(*) - count(resolved_at) AS still_open,
    (round(sum(lasted) / (count(lasted) * 6e6)) / 10)::DECIMAL(14, 1) AS mean_duration_min,
    (round(max(lasted) / 6e6) / 10)::DECIMAL(14, 1) AS max_duration_min,
    (round(max(age) FILTER (resolved_at IS NULL) / 6e6) / 10)::DECIMAL(14, 1) AS oldest_open_age_min,
    (round(sum(waited) / (count(waited) * 1e5)) / 10)::DECIMAL(16, 1) AS mean_notice_delay_s,
    max(opened_at) AS last_opened_at
FROM spans GROUP BY rule
