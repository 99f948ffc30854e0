-- Reading insert rules; the earliest received row of a key is kept (identical ties kept once).
WITH r AS (
  SELECT *, min(received_at) OVER (PARTITION BY serial, building_id, floor_id, room_id, event_date) AS t0,
         row_number() OVER (PARTITION BY serial, building_id, floor_id, room_id, event_date ORDER BY received_at NULLS LAST) AS rn
  FROM sensor_readings
), ties AS (
  SELECT serial, building_id, floor_id, room_id, event_date, count(*) AS nd
  FROM (SELECT DISTINCT * EXCLUDE (t0, rn) FROM r WHERE received_at IS NOT DISTINCT FROM t0)
  GROUP BY ALL
), f AS (
  SELECT r.*,
    [CASE WHEN NOT EXISTS (SELECT 1 FROM rooms m WHERE m.building_id = r.building_id AND m.floor_id = r.floor_id
                           AND m.room_id = r.room_id) THEN 'unknown_room' END,
     CASE WHEN r.serial IS NULL OR r.sensor_kind IS NULL OR r.building_id IS NULL OR r.floor_id IS NULL OR r.room_id IS NULL
            OR r.event_date IS NULL OR r.is_estimated IS NULL OR r.is_alarm IS NULL OR r.repair_type IS NULL
            OR r.value IS NULL OR r.received_at IS NULL THEN 'missing_value' END,
     CASE WHEN r.rn > 1 OR t.nd > 1 THEN 'duplicate_key' END] AS v
  FROM r LEFT JOIN ties t ON t.serial IS NOT DISTINCT FROM r.serial AND t.building_id IS NOT DISTINCT FROM r.building_id
    AND t.floor_id IS NOT DISTINCT FROM r.floor_id AND t.room_id IS NOT DISTINCT FROM r.room_id
    AND t.event_date IS NOT DISTINCT FROM r.event_date
)
SELECT serial, building_id, floor_id, room_id, event_date, received_at,
       list_sort(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) AS violations,
       len(list_filter(v, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM f
