-- Buildings with a health margin below 30, per area and weighted by each hazard's share of its impacts.
WITH s AS (
  SELECT serial, building_id, event_date, value,
         lead(event_date) OVER (PARTITION BY sensor_kind, building_id
                                ORDER BY event_date, serial, floor_id, room_id, value NULLS FIRST) AS next_date
  FROM sensor_readings WHERE is_alarm AND NOT is_estimated
), b AS (
  SELECT building_id, sum(CAST(value AS DECIMAL(24, 6))) AS s FROM (SELECT DISTINCT * FROM s) GROUP BY building_id
), damaged AS (
  SELECT g.area_id, count(DISTINCT b.building_id) AS n
  FROM b JOIN buildings g USING (building_id) WHERE greatest(100 - b.s % 100, 0) < 30 AND b.s IS NOT NULL GROUP BY g.area_id
), c AS (
  SELECT g.area_id, i.hazard_id, count(*) AS n FROM hazard_impacts i JOIN buildings g USING (building_id) GROUP BY ALL
), p AS (
  SELECT area_id, hazard_id, 100.0 * n / sum(n) OVER (PARTITION BY area_id) AS probability FROM c
)
SELECT p.area_id, p.hazard_id, coalesce(d.n, 0) AS n_damaged, p.probability, coalesce(d.n, 0) * p.probability / 100 AS exposure
FROM p LEFT JOIN damaged d ON d.area_id = p.area_id
