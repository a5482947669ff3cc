SELECT steam_appid, max(collected_at) AS last_collected_at,
    list(e.player_count ORDER BY collected_at DESC, e.player_count DESC)[1] AS player_count,
    list(e.player_count ORDER BY collected_at DESC, e.player_count DESC)[2] AS previous_count,
    max(e.player_count) AS peak_count,
    first(collected_at ORDER BY e.player_count DESC, collected_at) AS peak_at, count(*) AS readings
FROM player_events AS e GROUP BY steam_appid
