-- The 25 busiest hour keys: first two characters of the time and its last one.
SELECT left(violation_time, 2) || right(violation_time, 1) AS hour_key, count(*)::BIGINT AS n
FROM parking_violations
WHERE violation_time IS NOT NULL
GROUP BY 1
ORDER BY n DESC, hour_key
LIMIT 25
