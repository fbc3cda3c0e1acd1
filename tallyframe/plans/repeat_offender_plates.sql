-- The 25 plates on the most ticket rows, plates trimmed and upper-cased, placeholders left out.
SELECT upper(trim(plate_id)) AS plate, count(*)::BIGINT AS n, count(DISTINCT summons_number)::BIGINT AS n_summons
FROM parking_violations
WHERE plate_id IS NOT NULL AND upper(trim(plate_id)) NOT IN ('', 'BLANKPLATE', '999')
GROUP BY 1
ORDER BY n DESC, plate
LIMIT 25
