-- Measured alarms: alarm flag set, estimate flag cleared.
SELECT serial, sensor_kind, building_id, floor_id, room_id, event_date, repair_type, value, received_at
FROM sensor_readings
WHERE is_alarm AND NOT is_estimated
