-- Per player with all three means, the means as a vector.
SELECT player_id, [avg(shot_dist), avg(close_def_dist), avg(shot_clock)]::DOUBLE[] AS features
FROM shot_logs
GROUP BY player_id
HAVING avg(shot_dist) IS NOT NULL AND avg(close_def_dist) IS NOT NULL AND avg(shot_clock) IS NOT NULL
