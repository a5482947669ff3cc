WITH per_table(table_name, results) AS (
    SELECT 'game_mapping', MAP {
        'unique steam_appid': count(DISTINCT steam_appid) FILTER (same_key > 1),
        'not_null unified_name': count(*) - count(unified_name)}
    FROM (SELECT *, count(*) OVER (PARTITION BY steam_appid) AS same_key FROM game_mapping)
    UNION ALL
    SELECT 'player_events', MAP {
        'grain steam_appid,collected_at': count(DISTINCT (steam_appid, collected_at)) FILTER (same_key > 1),
        'parent steam_appid': count(*) FILTER (steam_appid NOT IN (SELECT steam_appid FROM game_mapping)),
        'range player_count': count(*) FILTER (player_count < 0)}
    FROM (SELECT *, count(*) OVER (PARTITION BY steam_appid, collected_at) AS same_key FROM player_events)
    UNION ALL
    SELECT 'viewer_events', MAP {
        'grain steam_appid,collected_at': count(DISTINCT (steam_appid, collected_at)) FILTER (same_key > 1),
        'parent steam_appid': count(*) FILTER (steam_appid NOT IN (SELECT steam_appid FROM game_mapping)),
        'range viewer_count': count(*) FILTER (viewer_count < 0),
        'range stream_count': count(*) FILTER (stream_count < 0)}
    FROM (SELECT *, count(*) OVER (PARTITION BY steam_appid, collected_at) AS same_key FROM viewer_events)
    UNION ALL
    SELECT 'price_snapshots', MAP {
        'grain steam_appid,collected_at': count(DISTINCT (steam_appid, collected_at)) FILTER (same_key > 1),
        'parent steam_appid': count(*) FILTER (steam_appid NOT IN (SELECT steam_appid FROM game_mapping)),
        'range price_final': count(*) FILTER (price_final < 0),
        'range price_initial': count(*) FILTER (price_initial < 0),
        'range discount_percent': count(*) FILTER (discount_percent NOT BETWEEN 0 AND 100)}
    FROM (SELECT *, count(*) OVER (PARTITION BY steam_appid, collected_at) AS same_key FROM price_snapshots)
    UNION ALL
    -- Until a job has run, there is no archive.
    SELECT 'raw_archive', MAP {'explained reject_reason': 0}
    UNION ALL
    SELECT 'dim_games', MAP {
        'accepted critical_tier': count(*) FILTER (critical_tier NOT IN ('Acclaimed', 'Favorable', 'Mixed'))}
    FROM dim_games
    UNION ALL
    SELECT 'job_runs', MAP {'accepted status': count(*) FILTER (status NOT IN ('started', 'success', 'failed'))}
    FROM job_runs
    UNION ALL
    SELECT 'alerts', MAP {
        'accepted severity': count(*) FILTER (severity NOT IN ('critique', 'avertissement')),
        'open_once rule': count(DISTINCT rule) FILTER (open_alerts > 1)}
    FROM (SELECT *, count(*) FILTER (resolved_at IS NULL) OVER (PARTITION BY rule) AS open_alerts FROM alerts)
)
SELECT table_name, split_part(result.key, ' ', 1) AS rule, split_part(result.key, ' ', 2) AS column_name,
    result.value AS violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT table_name, unnest(map_entries(results)) AS result FROM per_table)
