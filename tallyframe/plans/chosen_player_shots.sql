-- Rows of the chosen players.
SELECT * FROM shot_logs WHERE player_id IN (9213345, 9861416, 9235981, 9266450)
