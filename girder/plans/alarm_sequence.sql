-- Next alarm date per sensor kind and building, then distinct tuples.
WITH a AS (
  SELECT * FROM sensor_readings WHERE is_alarm AND NOT is_estimated
), s AS (
  SELECT serial, building_id, event_date, value,
         lead(event_date) OVER (PARTITION BY sensor_kind, building_id
                                ORDER BY event_date, serial, floor_id, room_id, value NULLS FIRST) AS next_date
  FROM a
)
SELECT DISTINCT serial, building_id, event_date, value, next_date FROM s
