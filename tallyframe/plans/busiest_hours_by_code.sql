-- Per violation_code, the three hour keys with the most tickets, ranked by count then key.
WITH counts AS (
  SELECT violation_code, left(violation_time, 2) || right(violation_time, 1) AS hour_key, count(*)::BIGINT AS n
  FROM parking_violations
  WHERE violation_time IS NOT NULL
  GROUP BY ALL
)
SELECT violation_code,
       (row_number() OVER (PARTITION BY violation_code ORDER BY n DESC, hour_key))::INTEGER AS rank,
       hour_key, n
FROM counts
QUALIFY rank <= 3
