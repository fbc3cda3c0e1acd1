-- Per player, the closest defender against whom the smallest share of shots goes in.
WITH pairs AS (
  SELECT player_id, closest_defender_player_id AS defender_id,
         sum(CASE WHEN shot_result = 'made' THEN 1 ELSE 0 END)::BIGINT AS successes, count(*)::BIGINT AS attempts
  FROM shot_logs
  WHERE player_id IS NOT NULL AND closest_defender_player_id IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY successes::DOUBLE / attempts, attempts DESC, defender_id) AS place
  FROM pairs
)
SELECT r.player_id, p.player_name, r.defender_id, d.player_name AS defender_name, r.successes, r.attempts,
       ((20000 * successes + attempts) // (2 * attempts))::DOUBLE / 10000 * 100 AS rate_pct
FROM ranked r
LEFT JOIN players p ON p.player_id = r.player_id
LEFT JOIN players d ON d.player_id = r.defender_id
WHERE place = 1
