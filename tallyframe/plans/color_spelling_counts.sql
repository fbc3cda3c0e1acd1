-- Complete rows per exact colour spelling, flagged when listed.
SELECT vehicle_color, count(*)::BIGINT AS n, vehicle_color IN ('BLAC', 'BK', 'BK/', 'BC', 'BCK', 'Black', 'BLK.', 'BK.', 'BLK', 'B LAC') AS listed
FROM parking_violations
WHERE vehicle_color IS NOT NULL AND street_code1 IS NOT NULL AND street_code2 IS NOT NULL AND street_code3 IS NOT NULL
GROUP BY vehicle_color
