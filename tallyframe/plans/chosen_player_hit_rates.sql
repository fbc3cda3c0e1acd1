-- Hit rates of the chosen players.
WITH counts AS (
  SELECT player_id, player_name, sum(CASE WHEN shot_result = 'made' THEN 1 ELSE 0 END)::BIGINT AS successes,
         count(*)::BIGINT AS attempts
  FROM shot_logs
  WHERE player_id IN (9213345, 9861416, 9235981, 9266450)
  GROUP BY player_id, player_name
)
SELECT player_id, player_name, successes, attempts, ((20000 * successes + attempts) // (2 * attempts))::DOUBLE / 10000 * 100 AS rate_pct
FROM counts
