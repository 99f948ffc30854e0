-- The first valid reading of each key against the last valid one that changed it.
WITH v AS (
  SELECT * FROM sensor_readings r
  WHERE EXISTS (SELECT 1 FROM rooms m WHERE m.building_id = r.building_id AND m.floor_id = r.floor_id AND m.room_id = r.room_id)
    AND serial IS NOT NULL AND sensor_kind IS NOT NULL AND event_date IS NOT NULL AND is_estimated IS NOT NULL
    AND is_alarm IS NOT NULL AND repair_type IS NOT NULL AND value IS NOT NULL AND received_at IS NOT NULL
), earliest AS (
  SELECT serial, building_id, floor_id, room_id, event_date, min(received_at) AS received_at FROM sensor_readings GROUP BY ALL
), tied AS (
  SELECT DISTINCT r.* FROM sensor_readings r JOIN earliest e USING (serial, building_id, floor_id, room_id, event_date, received_at)
), single AS (
  SELECT serial, building_id, floor_id, room_id, event_date FROM tied GROUP BY ALL HAVING count(*) = 1
), kept AS (
  SELECT DISTINCT v.* FROM v JOIN earliest USING (serial, building_id, floor_id, room_id, event_date, received_at)
  JOIN single USING (serial, building_id, floor_id, room_id, event_date)
), fresh AS (
  SELECT * EXCLUDE (received_at), min(received_at) AS received_at FROM v GROUP BY ALL
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY serial, building_id, floor_id, room_id, event_date, received_at) AS n FROM fresh
), latest AS (
  SELECT c.* FROM counted c JOIN kept k USING (serial, building_id, floor_id, room_id, event_date)
  WHERE c.n = 1 AND c.received_at > k.received_at
  QUALIFY row_number() OVER (PARTITION BY serial, building_id, floor_id, room_id, event_date ORDER BY c.received_at DESC) = 1
)
SELECT serial, building_id, floor_id, room_id, event_date, k.value AS old_value, l.value AS new_value,
       k.is_alarm AS old_alarm, l.is_alarm AS new_alarm, l.received_at AS corrected_at
FROM latest l JOIN kept k USING (serial, building_id, floor_id, room_id, event_date)
