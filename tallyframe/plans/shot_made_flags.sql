-- Per shot, 1 when the result is exactly 'made'.
SELECT game_id, player_id, shot_number, shot_result,
       (CASE WHEN shot_result = 'made' THEN 1 ELSE 0 END)::INTEGER AS made
FROM shot_logs
