-- Logged name spellings that differ from the roster's canonical name, with their shot counts.
WITH spellings AS (
  SELECT player_id, player_name, count(*)::BIGINT AS n_shots
  FROM shot_logs
  WHERE player_id IS NOT NULL
  GROUP BY ALL
)
SELECT s.player_id, s.player_name AS logged_name, p.player_name AS roster_name, s.n_shots
FROM spellings s
LEFT JOIN players p ON s.player_id = p.player_id
WHERE s.player_name IS DISTINCT FROM p.player_name OR p.player_id IS NULL
