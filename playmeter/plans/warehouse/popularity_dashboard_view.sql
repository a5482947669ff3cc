SELECT game_id, unified_name, genre, critical_tier, day, avg_player_count, avg_viewer_count
FROM dim_games JOIN fact_popularity USING (game_id)
