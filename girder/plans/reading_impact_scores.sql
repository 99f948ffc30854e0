-- Distinct readings joined to same-day impacts on their building.
WITH u AS (
  SELECT DISTINCT serial, building_id, floor_id, room_id, event_date, is_estimated, is_alarm, repair_type, value
  FROM sensor_readings
)
SELECT u.serial, u.building_id, u.floor_id, u.room_id, u.event_date, u.repair_type, u.value,
       i.hazard_id, 10 - i.level AS post_impact, 7 * (10 - u.value) AS baseline
FROM u LEFT JOIN hazard_impacts i ON i.building_id = u.building_id AND i.event_date = u.event_date
