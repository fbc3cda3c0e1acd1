-- Complete rows with a listed black spelling and a listed street code.
SELECT summons_number, vehicle_color, street_code1, street_code2, street_code3
FROM parking_violations
WHERE vehicle_color IS NOT NULL AND street_code1 IS NOT NULL AND street_code2 IS NOT NULL AND street_code3 IS NOT NULL AND vehicle_color IN ('BLAC', 'BK', 'BK/', 'BC', 'BCK', 'Black', 'BLK.', 'BK.', 'BLK', 'B LAC') AND (street_code1 IN (34510, 10030, 34050) OR street_code2 IN (34510, 10030, 34050) OR street_code3 IN (34510, 10030, 34050))
