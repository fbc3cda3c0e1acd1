-- Per player, the longest run of made shots within one game, and where it began.
WITH single AS (
  SELECT player_id, game_id, shot_number, bool_or(coalesce(shot_result = 'made', false)) AS made
  FROM shot_logs
  WHERE player_id IS NOT NULL
  GROUP BY ALL
),
placed AS (
  SELECT *,
         row_number() OVER (PARTITION BY player_id, game_id ORDER BY shot_number)
         - row_number() OVER (PARTITION BY player_id, game_id, made ORDER BY shot_number) AS run
  FROM single
),
runs AS (
  SELECT player_id, count(*) AS streak, game_id, min(shot_number) AS first_shot_number
  FROM placed
  WHERE made
  GROUP BY player_id, game_id, run
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY streak DESC, game_id, first_shot_number) AS place
  FROM runs
)
SELECT p.player_id, coalesce(r.streak, 0)::BIGINT AS streak, r.game_id, r.first_shot_number
FROM (SELECT DISTINCT player_id FROM single) p
LEFT JOIN ranked r ON r.player_id = p.player_id AND r.place = 1
