-- Per player, shot count and mean measures, each mean skipping its nulls.
SELECT player_id, count(*)::BIGINT AS n_shots,
       avg(shot_dist) AS avg_shot_dist, avg(close_def_dist) AS avg_close_def_dist,
       avg(shot_clock) AS avg_shot_clock
FROM shot_logs
GROUP BY player_id
