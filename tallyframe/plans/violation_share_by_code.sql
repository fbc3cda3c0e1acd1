-- Per violation_code, the share of complete ticket rows with a listed black spelling and street code.
SELECT violation_code,
       count(*) FILTER (WHERE vehicle_color IN ('BLAC', 'BK', 'BK/', 'BC', 'BCK', 'Black', 'BLK.', 'BK.', 'BLK', 'B LAC') AND (street_code1 IN (34510, 10030, 34050) OR street_code2 IN (34510, 10030, 34050) OR street_code3 IN (34510, 10030, 34050)))::BIGINT AS matched,
       count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE vehicle_color IN ('BLAC', 'BK', 'BK/', 'BC', 'BCK', 'Black', 'BLK.', 'BK.', 'BLK', 'B LAC') AND (street_code1 IN (34510, 10030, 34050) OR street_code2 IN (34510, 10030, 34050) OR street_code3 IN (34510, 10030, 34050))))::DOUBLE / count(*) AS share
FROM parking_violations
WHERE vehicle_color IS NOT NULL AND street_code1 IS NOT NULL AND street_code2 IS NOT NULL AND street_code3 IS NOT NULL
GROUP BY violation_code
