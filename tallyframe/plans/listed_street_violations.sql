-- Rows with any street code listed.
SELECT summons_number, street_code1, street_code2, street_code3
FROM parking_violations
WHERE street_code1 IN (34510, 10030, 34050) OR street_code2 IN (34510, 10030, 34050) OR street_code3 IN (34510, 10030, 34050)
