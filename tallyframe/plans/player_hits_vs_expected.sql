-- Made shots per player, beside those all players together would make from the same distances.
WITH flagged AS (
  SELECT player_id, floor(shot_dist) AS foot, CASE WHEN shot_result = 'made' THEN 1 ELSE 0 END AS made
  FROM shot_logs
),
rated AS (
  SELECT player_id, made, avg(made) OVER (PARTITION BY foot) AS rate
  FROM flagged
)
SELECT player_id, sum(made)::BIGINT AS successes, count(*)::BIGINT AS attempts, sum(rate)::DOUBLE AS expected
FROM rated
GROUP BY player_id
