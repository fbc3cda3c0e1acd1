-- Per listed street code, the matching black-car rows carrying it in any code column.
WITH matching AS (
  SELECT * FROM parking_violations WHERE vehicle_color IS NOT NULL AND street_code1 IS NOT NULL AND street_code2 IS NOT NULL AND street_code3 IS NOT NULL AND vehicle_color IN ('BLAC', 'BK', 'BK/', 'BC', 'BCK', 'Black', 'BLK.', 'BK.', 'BLK', 'B LAC') AND (street_code1 IN (34510, 10030, 34050) OR street_code2 IN (34510, 10030, 34050) OR street_code3 IN (34510, 10030, 34050))
)
SELECT s.code::INTEGER AS street_code, count(*)::BIGINT AS n
FROM matching
JOIN (VALUES (34510), (10030), (34050)) AS s(code)
  ON s.code IN (matching.street_code1, matching.street_code2, matching.street_code3)
GROUP BY 1
