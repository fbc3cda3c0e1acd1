-- Hour key of every ticket with a time.
SELECT summons_number, violation_time, left(violation_time, 2) || right(violation_time, 1) AS hour_key
FROM parking_violations
WHERE violation_time IS NOT NULL
