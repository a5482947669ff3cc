SELECT max(day) AS last_day, count(*) FILTER (day = (SELECT max(day) FROM fact_popularity)) AS last_day_rows,
    (SELECT count(*) FROM dim_games) AS games, (DATE '2025-03-31' - max(day))::INTEGER AS lag_days,
    count(*) FILTER (day = DATE '2025-03-30') AS control_day_rows, control_day_rows > 0 AS control_day_present
FROM fact_popularity
