-- Shared part: the panel files with their lists, and every entry of the readable ones.
lists AS (
    SELECT file_id, kind,
        CASE WHEN json_type(try_cast(body AS JSON), '$.titres') = 'ARRAY'
            THEN json_extract(try_cast(body AS JSON), '$.titres[*]') END AS items
    FROM panel_files
),
entries AS (
    SELECT *,
        CASE WHEN json_type(entry, '$.steam_appid') LIKE '%BIGINT'
            THEN try_cast(entry ->> 'steam_appid' AS BIGINT) END AS steam_appid,
        CASE WHEN json_type(entry, '$.unified_name') = 'VARCHAR' THEN entry ->> 'unified_name' END AS unified_name
    FROM (SELECT file_id, kind, unnest(items) AS entry, generate_subscripts(items, 1) AS place FROM lists)
)
