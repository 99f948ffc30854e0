-- Damage forecast for every sensor kind, ranked within the kind.
WITH a AS (
  SELECT * FROM sensor_readings WHERE is_alarm AND NOT is_estimated 
), s AS (
  SELECT sensor_kind, building_id, event_date, value,
         lead(event_date) OVER (PARTITION BY sensor_kind, building_id
                                ORDER BY event_date, serial, floor_id, room_id, value NULLS FIRST) AS next_date
  FROM a
), st AS (
  SELECT sensor_kind, building_id, avg(date_diff('day', event_date, next_date)) AS mean_gap, max(event_date) AS last_date,
         CAST(sum(CAST(value AS DECIMAL(24, 6))) AS DOUBLE) AS sum_value, min(value) AS min_value, max(value) AS max_value
  FROM s GROUP BY sensor_kind, building_id
), r AS (
  SELECT *, CASE WHEN sum_value IS NOT NULL THEN greatest(100 - sum_value, 0) END AS raw FROM st
), d AS (
  SELECT *,
         CASE WHEN max_value <> 0 THEN round(raw / max_value * mean_gap) END AS e_days,
         CASE WHEN min_value <> 0 THEN round(raw / min_value * mean_gap) END AS l_days
  FROM r
), f AS (
  SELECT *,
         CASE WHEN e_days <= date_diff('day', last_date, DATE '9999-12-31')
              THEN CAST(last_date + CAST(e_days AS INTEGER) AS DATE) END AS earliest_date,
         CASE WHEN l_days <= date_diff('day', last_date, DATE '9999-12-31')
              THEN CAST(last_date + CAST(l_days AS INTEGER) AS DATE) END AS latest_date
  FROM d
)
SELECT sensor_kind, building_id, CAST(round(min_value) AS BIGINT) AS min_value, CAST(round(max_value) AS BIGINT) AS max_value,
       CAST(round(raw) AS BIGINT) AS margin, last_date, earliest_date, latest_date,
       CAST(rank() OVER (PARTITION BY sensor_kind ORDER BY raw NULLS FIRST, earliest_date NULLS FIRST) AS BIGINT) AS priority,
       CASE WHEN raw >= 60 THEN 'minor' WHEN raw >= 30 THEN 'moderate' WHEN raw >= 1 THEN 'urgent'
            ELSE 'immediate' END AS status
FROM f
