WITH RECURSIVE traits AS (
    SELECT steam_appid, unnest([
        'category ' || twitch_game_id,
        'label ' || nullif(regexp_replace(lower(unified_name), '[^a-z0-9]', '', 'g'), ''),
        'label ' || nullif(regexp_replace(lower(steam_name), '[^a-z0-9]', '', 'g'), '')]) AS trait
    FROM game_mapping
),
links AS (SELECT DISTINCT a.steam_appid AS one, b.steam_appid AS other FROM traits a JOIN traits b USING (trait)),
reached AS (
    SELECT steam_appid, steam_appid AS one FROM game_mapping
    UNION
    SELECT steam_appid, other FROM reached JOIN links USING (one)
),
members AS (SELECT steam_appid, min(one) AS cluster_id FROM reached GROUP BY ALL)
SELECT steam_appid, cluster_id, count(*) OVER clusters AS cluster_size,
    count(DISTINCT twitch_game_id) OVER clusters AS cluster_categories
FROM members JOIN game_mapping USING (steam_appid)
WINDOW clusters AS (PARTITION BY cluster_id)
