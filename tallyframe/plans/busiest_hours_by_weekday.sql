-- Per ISO weekday of the issue date, the three hour keys with the most tickets.
WITH counts AS (
  SELECT isodow(try_strptime(issue_date, '%m/%d/%Y'))::INTEGER AS weekday,
         left(violation_time, 2) || right(violation_time, 1) AS hour_key,
         count(*)::BIGINT AS n
  FROM parking_violations
  WHERE violation_time IS NOT NULL
  GROUP BY ALL
)
SELECT weekday, (row_number() OVER (PARTITION BY weekday ORDER BY n DESC, hour_key))::INTEGER AS rank, hour_key, n
FROM counts
QUALIFY rank <= 3
