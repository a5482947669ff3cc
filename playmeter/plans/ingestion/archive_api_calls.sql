WITH
-- include sources/answers.sql
SELECT source, identifier, collected_at, call_id, http_status, cause IS NULL AS usable,
    CASE WHEN call_error IS NOT NULL THEN left(call_error, 500)
        WHEN cause IS NULL OR cause = 'unreadable' THEN cause
        WHEN source = 'twitch_viewers' THEN 'champ data absent de la reponse'
        WHEN source = 'steam_player_count' AND cause = 'refused'
            THEN 'result=' || coalesce(result::VARCHAR, 'None')
        WHEN source = 'steam_player_count' THEN 'player_count absent de la reponse'
        WHEN cause = 'refused' THEN 'success=false cote Steam'
        ELSE 'aucun price_overview expose'
    END AS reject_reason
FROM faults WHERE attempt = 1
