-- Area total risk: rounded mean of its current risk coefficients.
WITH pairs AS (
  SELECT DISTINCT hazard_id, area_id FROM risk_surveys WHERE is_current
), s AS (
  SELECT i.hazard_id, b.area_id,
         CAST(i.level AS DECIMAL(24, 6)) - CAST(i.distance AS DECIMAL(24, 6)) / 100 AS score
  FROM hazard_impacts i JOIN buildings b ON b.building_id = i.building_id
), cr AS (
  SELECT p.hazard_id, p.area_id, CASE WHEN count(s.score) > 0 THEN CAST(sign(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * 2 + (count(s.score)) * 1000000) // (2 * (count(s.score)) * 1000000)) AS BIGINT) END AS risk_coefficient
  FROM pairs p LEFT JOIN s ON s.hazard_id = p.hazard_id AND s.area_id = p.area_id
  GROUP BY p.hazard_id, p.area_id
)
SELECT a.area_id, a.location,
       (SELECT CASE WHEN count(risk_coefficient) > 0 THEN CAST(sign(CAST((sum(risk_coefficient)) * 1 AS HUGEINT)) * ((abs(CAST((sum(risk_coefficient)) * 1 AS HUGEINT)) * 2 + (count(risk_coefficient)) * 1) // (2 * (count(risk_coefficient)) * 1)) AS BIGINT) END FROM cr WHERE cr.area_id = a.area_id) AS total_risk
FROM areas a
