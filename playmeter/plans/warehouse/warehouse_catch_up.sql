WITH
-- include plans/warehouse/daily.sql
,
calendar AS (
    SELECT day, day IN (SELECT day FROM player_days) AS promoted
    FROM (SELECT DATE '2025-03-01' + step::INTEGER AS day FROM range(31) AS steps(step))
),
games AS (
    SELECT steam_appid, coalesce(game_id, 'new ' || steam_appid) AS game_id
    FROM game_mapping AS m LEFT JOIN game_titles USING (steam_appid)
    WHERE is_active OR EXISTS (FROM dim_games AS d WHERE d.steam_appid = m.steam_appid)
),
figures AS (
    SELECT game_id, day, [avg_player_count, max_player_count, avg_viewer_count, max_viewer_count] AS fresh
    FROM games JOIN player_days USING (steam_appid) LEFT JOIN viewer_days USING (steam_appid, day)
),
stored AS (
    SELECT game_id, day, [avg_player_count, max_player_count, avg_viewer_count, max_viewer_count] AS former
    FROM fact_popularity
),
new_prices AS (
    SELECT game_id, collected_at FROM games JOIN price_snapshots USING (steam_appid) WHERE price_final > 0
    EXCEPT
    SELECT game_id, collected_at FROM fact_prices WHERE store_id = 'store-1'
),
price_days AS (SELECT timezone('UTC', collected_at)::DATE AS day, count(*) AS prices FROM new_prices GROUP BY ALL)
SELECT day, promoted,
    count(fresh) FILTER (former IS NULL) AS facts_inserted,
    count(*) FILTER (fresh::VARCHAR <> former::VARCHAR) AS facts_corrected,
    if(promoted, coalesce(any_value(prices), 0), 0) AS prices_inserted,
    count(game_id) AS facts_after,
    sum(coalesce(fresh, former)[1])::DECIMAL(22, 2) AS players_after,
    sum(coalesce(fresh, former)[3])::DECIMAL(22, 2) AS viewers_after
FROM calendar LEFT JOIN (FROM stored FULL JOIN figures USING (game_id, day)) USING (day) LEFT JOIN price_days USING (day)
GROUP BY day, promoted
