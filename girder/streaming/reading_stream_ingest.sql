-- Final reading store: per key the earliest received row, if it breaks no insert rule.
WITH r AS (
  SELECT *, min(received_at) OVER (PARTITION BY serial, building_id, floor_id, room_id, event_date) AS t0,
         row_number() OVER (PARTITION BY serial, building_id, floor_id, room_id, event_date ORDER BY received_at NULLS LAST) AS rn
  FROM sensor_readings
), ties AS (
  SELECT serial, building_id, floor_id, room_id, event_date, count(*) AS nd
  FROM (SELECT DISTINCT * EXCLUDE (t0, rn) FROM r WHERE received_at IS NOT DISTINCT FROM t0)
  GROUP BY ALL
)
SELECT DISTINCT r.serial, r.sensor_kind, r.building_id, r.floor_id, r.room_id, r.event_date, r.is_estimated, r.is_alarm,
       r.repair_type, r.value, r.received_at
FROM r LEFT JOIN ties t ON t.serial IS NOT DISTINCT FROM r.serial AND t.building_id IS NOT DISTINCT FROM r.building_id
  AND t.floor_id IS NOT DISTINCT FROM r.floor_id AND t.room_id IS NOT DISTINCT FROM r.room_id
  AND t.event_date IS NOT DISTINCT FROM r.event_date
WHERE r.rn = 1 AND coalesce(t.nd, 1) = 1
  AND EXISTS (SELECT 1 FROM rooms m WHERE m.building_id = r.building_id AND m.floor_id = r.floor_id AND m.room_id = r.room_id)
  AND r.serial IS NOT NULL AND r.sensor_kind IS NOT NULL AND r.building_id IS NOT NULL AND r.floor_id IS NOT NULL
  AND r.room_id IS NOT NULL AND r.event_date IS NOT NULL AND r.is_estimated IS NOT NULL AND r.is_alarm IS NOT NULL
  AND r.repair_type IS NOT NULL AND r.value IS NOT NULL AND r.received_at IS NOT NULL
