-- Ids logged under two or more exact name spellings.
SELECT player_id, count(DISTINCT player_name)::BIGINT AS n_names,
       list_sort(list(DISTINCT player_name) FILTER (WHERE player_name IS NOT NULL)) AS names,
       count(*)::BIGINT AS n_shots
FROM shot_logs
WHERE player_id IS NOT NULL
GROUP BY player_id
HAVING count(DISTINCT player_name) >= 2
