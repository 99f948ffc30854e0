-- Sensor values in the 30 days before each hazard event and in the 30 from its day on.
WITH hit AS (
  SELECT DISTINCT hazard_id, area_id, event_date, building_id FROM hazard_impacts JOIN buildings USING (building_id)
), reading AS (
  SELECT building_id, event_date AS day, value FROM (
    SELECT DISTINCT serial, building_id, floor_id, room_id, event_date, is_estimated, is_alarm, repair_type, value FROM sensor_readings
  ) WHERE NOT is_estimated
), near AS (
  SELECT h.*, r.value, r.day < h.event_date AS before
  FROM hit h LEFT JOIN reading r ON r.building_id = h.building_id AND r.day >= h.event_date - 30 AND r.day < h.event_date + 30
)
SELECT hazard_id, area_id, event_date, count(DISTINCT building_id) AS n_buildings,
       count(value) FILTER (before) AS n_before, avg(value) FILTER (before) AS mean_before,
       count(value) FILTER (NOT before) AS n_after, avg(value) FILTER (NOT before) AS mean_after
FROM near GROUP BY hazard_id, area_id, event_date
