-- Mean score of the impacts strictly after each history survey, rounded half away from zero exactly; 0 when none.
WITH h AS (
  SELECT DISTINCT hazard_id, area_id, survey_date FROM risk_surveys WHERE NOT is_current
), s AS (
  SELECT i.hazard_id, b.area_id, i.event_date,
         CAST(i.level AS DECIMAL(24, 6)) - CAST(i.distance AS DECIMAL(24, 6)) / 100 AS score
  FROM hazard_impacts i JOIN buildings b ON b.building_id = i.building_id
)
SELECT h.hazard_id, h.area_id, h.survey_date, coalesce(CASE WHEN count(s.score) > 0 THEN CAST(sign(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * 2 + (count(s.score)) * 1000000) // (2 * (count(s.score)) * 1000000)) AS BIGINT) END, 0) AS risk_coefficient
FROM h LEFT JOIN s ON s.hazard_id = h.hazard_id AND s.area_id = h.area_id AND s.event_date > h.survey_date
GROUP BY h.hazard_id, h.area_id, h.survey_date
