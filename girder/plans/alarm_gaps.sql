-- Every measured alarm with the next alarm date and the gap in days.
WITH a AS (
  SELECT * FROM sensor_readings WHERE is_alarm AND NOT is_estimated
), s AS (
  SELECT sensor_kind, serial, building_id, floor_id, room_id, event_date, value,
         lead(event_date) OVER (PARTITION BY sensor_kind, building_id
                                ORDER BY event_date, serial, floor_id, room_id, value NULLS FIRST) AS next_date
  FROM a
)
SELECT *, CAST(date_diff('day', event_date, next_date) AS INTEGER) AS gap_days FROM s
