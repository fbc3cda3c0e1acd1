-- The 25 street codes on the most tickets, each with its most frequent name.
WITH carried AS (
  SELECT unnest(list_distinct([street_code1, street_code2, street_code3])) AS street_code
  FROM parking_violations
),
top AS (
  SELECT street_code, count(*)::BIGINT AS tickets
  FROM carried
  WHERE street_code <> 0
  GROUP BY street_code
  ORDER BY tickets DESC, street_code
  LIMIT 25
),
names AS (
  SELECT street_code1 AS street_code, upper(trim(street_name, ' ')) AS street_name, count(*) AS n
  FROM parking_violations
  GROUP BY ALL
  HAVING upper(trim(street_name, ' ')) <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY street_code ORDER BY n DESC, street_name) AS place
  FROM names
)
SELECT t.street_code, r.street_name, t.tickets
FROM top t
LEFT JOIN ranked r ON r.street_code = t.street_code AND r.place = 1
