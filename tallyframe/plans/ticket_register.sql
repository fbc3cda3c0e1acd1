-- Tickets whose latest usable message is not a void, with that message's values.
WITH usable AS (
  SELECT *, row_number() OVER (PARTITION BY summons_number ORDER BY version DESC, received_at DESC, message_id DESC) AS place
  FROM ticket_messages
  WHERE summons_number IS NOT NULL AND version >= 1 AND lower(action) IN ('issue', 'correct', 'void')
)
SELECT summons_number, version, officer_id, written_at, received_at, plate_id, violation_code, street_code, vehicle_color
FROM usable
WHERE place = 1 AND lower(action) <> 'void'
