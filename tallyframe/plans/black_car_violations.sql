-- Rows whose colour is exactly a listed black spelling.
SELECT summons_number, vehicle_color FROM parking_violations WHERE vehicle_color IN ('BLAC', 'BK', 'BK/', 'BC', 'BCK', 'Black', 'BLK.', 'BK.', 'BLK', 'B LAC')
