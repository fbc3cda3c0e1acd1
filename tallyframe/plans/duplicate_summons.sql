-- Summons numbers on two or more rows, with their distinct versions.
WITH versions AS (
  SELECT *, count(*) AS copies FROM parking_violations GROUP BY ALL
)
SELECT summons_number, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM versions
GROUP BY summons_number
HAVING sum(copies) >= 2
