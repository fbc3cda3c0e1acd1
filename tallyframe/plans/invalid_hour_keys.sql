-- Hour keys that are not 00-12 followed by A or P, with their counts.
SELECT left(violation_time, 2) || right(violation_time, 1) AS hour_key, count(*)::BIGINT AS n
FROM parking_violations
WHERE violation_time IS NOT NULL
GROUP BY 1
HAVING NOT regexp_full_match(hour_key, '(0[0-9]|1[0-2])[AP]')
