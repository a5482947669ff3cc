WITH ticks AS (
    SELECT unnest(generate_series(
        TIMESTAMPTZ '2025-03-04 00:00:00+00', TIMESTAMPTZ '2025-03-31 21:00:00+00', INTERVAL 15 MINUTES)) AS tick
),
known AS (SELECT ingested_at, max(collected_at) OVER (ORDER BY ingested_at) AS newest FROM player_events),
evaluated AS (
    SELECT tick, (round((epoch_us(tick) - epoch_us(newest)) / 6e6) / 10)::DECIMAL(14, 1) AS age,
        coalesce(age > 90, true) AS fired
    FROM ticks ASOF LEFT JOIN known ON tick >= ingested_at
),
spells AS (SELECT *, min(tick) FILTER (NOT fired) OVER (ORDER BY tick DESC) AS resolved_at FROM evaluated)
SELECT min(tick) AS opened_at, resolved_at, first(age ORDER BY tick) AS opening_value,
    coalesce(regexp_replace(opening_value::VARCHAR, '\.0$', ''), 'inconnue') AS value_text, count(*) AS evaluations
FROM spells WHERE fired GROUP BY resolved_at
