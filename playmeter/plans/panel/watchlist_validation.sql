WITH
-- include sources/panel_files.sql
,
watched AS (SELECT * FROM entries WHERE kind = 'watchlist')
SELECT *, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (VALUES
    ('file_unreadable', (SELECT count(*) FROM lists WHERE kind = 'watchlist' AND items IS NULL)),
    ('list_empty', (SELECT count(*) FROM lists WHERE kind = 'watchlist' AND len(items) = 0)),
    ('field_missing', (SELECT count(*) FROM watched
        WHERE (entry ->> 'steam_appid') IS NULL OR (entry ->> 'unified_name') IS NULL)),
    ('appid_invalid', (SELECT count(*) FROM watched
        WHERE (entry ->> 'steam_appid') IS NOT NULL AND coalesce(steam_appid, 0) <= 0)),
    ('appid_repeated', (SELECT count(steam_appid) FROM
        (SELECT steam_appid FROM watched GROUP BY ALL HAVING count(*) > 1))),
    ('name_repeated', (SELECT count(unified_name) FROM
        (SELECT unified_name FROM watched GROUP BY ALL HAVING count(*) > 1)))
) AS checks(check_name, violations)
