-- Wear indexes: exact sums of the scores modulo 10 per sensor and repair type.
WITH u AS (
  SELECT DISTINCT serial, building_id, floor_id, room_id, event_date, is_estimated, is_alarm, repair_type, value
  FROM sensor_readings
), sc AS (
  SELECT u.serial, u.building_id, u.floor_id, u.room_id, u.event_date, u.repair_type,
         10 - i.level AS post_impact, 7 * (10 - u.value) AS baseline
  FROM u LEFT JOIN hazard_impacts i ON i.building_id = u.building_id AND i.event_date = u.event_date
), g AS (
  SELECT serial, repair_type,
         CAST(sum(CAST(post_impact AS DECIMAL(24, 6))) % 10 AS DOUBLE) AS post_impact_index,
         CAST(sum(CAST(baseline AS DECIMAL(24, 6))) % 10 AS DOUBLE) AS baseline_index,
         max(event_date) AS last_date
  FROM sc GROUP BY serial, repair_type
), r AS (
  SELECT serial, repair_type, building_id, floor_id, room_id,
         row_number() OVER (PARTITION BY serial, repair_type
                            ORDER BY event_date DESC, building_id DESC, floor_id DESC, room_id DESC) AS rn
  FROM sc
)
SELECT g.serial, g.repair_type, r.building_id, r.floor_id, r.room_id, g.last_date,
       g.post_impact_index, g.baseline_index
FROM g JOIN r ON r.serial = g.serial AND r.repair_type IS NOT DISTINCT FROM g.repair_type AND r.rn = 1
