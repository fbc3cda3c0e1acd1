-- Distinct shot-log rows.
SELECT DISTINCT * FROM shot_logs
