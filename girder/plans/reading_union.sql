-- Distinct readings over the nine shared columns.
SELECT DISTINCT serial, building_id, floor_id, room_id, event_date, is_estimated, is_alarm, repair_type, value
FROM sensor_readings
