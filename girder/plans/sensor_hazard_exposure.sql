-- Hazards and probabilities of the areas each sensor reported from.
WITH c AS (
  SELECT b.area_id, i.hazard_id, count(*) AS n
  FROM hazard_impacts i JOIN buildings b ON b.building_id = i.building_id
  GROUP BY ALL
), p AS (
  SELECT area_id, hazard_id, 100.0 * n / sum(n) OVER (PARTITION BY area_id) AS probability FROM c
), sa AS (
  SELECT DISTINCT r.serial, b.area_id
  FROM sensor_readings r JOIN buildings b ON b.building_id = r.building_id
  WHERE b.area_id IN (SELECT area_id FROM areas)
)
SELECT DISTINCT sa.serial, p.hazard_id, p.probability FROM sa JOIN p USING (area_id)
