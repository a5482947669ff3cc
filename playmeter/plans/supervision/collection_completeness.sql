WITH
-- include plans/supervision/gauges.sql
SELECT *, expected_titles - collected_titles AS missing_titles,
    (SELECT coverage::DECIMAL(14, 1) FROM gauges) AS completeness_pct
FROM (SELECT (SELECT count(*) FROM game_mapping WHERE is_active) AS expected_titles,
    (SELECT count(DISTINCT steam_appid) FROM recent) AS collected_titles)
