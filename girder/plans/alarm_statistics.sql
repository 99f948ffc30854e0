-- Per building and kind summary of the alarm gaps.
WITH a AS (
  SELECT * FROM sensor_readings WHERE is_alarm AND NOT is_estimated
), s AS (
  SELECT sensor_kind, building_id, event_date, value,
         lead(event_date) OVER (PARTITION BY sensor_kind, building_id
                                ORDER BY event_date, serial, floor_id, room_id, value NULLS FIRST) AS next_date
  FROM a
)
SELECT sensor_kind, building_id,
       avg(date_diff('day', event_date, next_date)) AS mean_gap,
       min(event_date) AS first_date, max(event_date) AS last_date,
       sum(value) AS sum_value, count(*) AS n_alarms,
       min(value) AS min_value, max(value) AS max_value,
       (max(value) - min(value)) / count(*) AS variability
FROM s GROUP BY sensor_kind, building_id
