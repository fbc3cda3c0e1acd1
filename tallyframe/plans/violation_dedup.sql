-- Distinct ticket rows.
SELECT DISTINCT * FROM parking_violations
