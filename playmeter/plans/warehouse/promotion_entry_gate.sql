SELECT day, count(event_id) AS events, count(DISTINCT steam_appid) AS titles, events > 0 AS promotable
FROM (SELECT DATE '2025-03-01' + step::INTEGER AS day FROM range(31) AS steps(step))
LEFT JOIN player_events ON timezone('UTC', collected_at)::DATE = day
GROUP BY day
