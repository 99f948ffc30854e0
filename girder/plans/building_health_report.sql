-- Building health: wrapped margin over distinct alarm tuples, ranked ascending.
WITH a AS (
  SELECT * FROM sensor_readings WHERE is_alarm AND NOT is_estimated
), s AS (
  SELECT serial, building_id, event_date, value,
         lead(event_date) OVER (PARTITION BY sensor_kind, building_id
                                ORDER BY event_date, serial, floor_id, room_id, value NULLS FIRST) AS next_date
  FROM a
), t AS (
  SELECT DISTINCT serial, building_id, event_date, value, next_date FROM s
), b AS (
  SELECT building_id, sum(CAST(value AS DECIMAL(24, 6))) AS s FROM t GROUP BY building_id
), m AS (
  SELECT building_id, CASE WHEN s IS NOT NULL THEN greatest(100 - s % 100, 0) END AS raw FROM b
)
SELECT building_id, CAST(round(raw) AS BIGINT) AS margin,
       CAST(rank() OVER (ORDER BY raw NULLS FIRST) AS BIGINT) AS priority,
       CASE WHEN raw >= 60 THEN 'minor' WHEN raw >= 30 THEN 'moderate' WHEN raw >= 5 THEN 'urgent'
            ELSE 'immediate' END AS status
FROM m
