-- Rows with colour and all three street codes present.
SELECT vehicle_color, street_code1, street_code2, street_code3
FROM parking_violations
WHERE vehicle_color IS NOT NULL AND street_code1 IS NOT NULL AND street_code2 IS NOT NULL AND street_code3 IS NOT NULL
