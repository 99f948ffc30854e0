-- Share of an area's impacts per hazard, in percent.
WITH c AS (
  SELECT b.area_id, i.hazard_id, count(*) AS n
  FROM hazard_impacts i JOIN buildings b ON b.building_id = i.building_id
  GROUP BY ALL
)
SELECT area_id, hazard_id, 100.0 * n / sum(n) OVER (PARTITION BY area_id) AS probability FROM c
