-- Area total risk minus the mean historical coefficient of the month before the current survey.
WITH pairs AS (
  SELECT DISTINCT hazard_id, area_id FROM risk_surveys WHERE is_current
), s AS (
  SELECT i.hazard_id, b.area_id, i.event_date,
         CAST(i.level AS DECIMAL(24, 6)) - CAST(i.distance AS DECIMAL(24, 6)) / 100 AS score
  FROM hazard_impacts i JOIN buildings b ON b.building_id = i.building_id
), cr AS (
  SELECT p.hazard_id, p.area_id, CASE WHEN count(s.score) > 0 THEN CAST(sign(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * 2 + (count(s.score)) * 1000000) // (2 * (count(s.score)) * 1000000)) AS BIGINT) END AS risk_coefficient
  FROM pairs p LEFT JOIN s ON s.hazard_id = p.hazard_id AND s.area_id = p.area_id
  GROUP BY p.hazard_id, p.area_id
), tot AS (
  SELECT a.area_id, a.location,
         (SELECT CASE WHEN count(risk_coefficient) > 0 THEN CAST(sign(CAST((sum(risk_coefficient)) * 1 AS HUGEINT)) * ((abs(CAST((sum(risk_coefficient)) * 1 AS HUGEINT)) * 2 + (count(risk_coefficient)) * 1) // (2 * (count(risk_coefficient)) * 1)) AS BIGINT) END FROM cr WHERE cr.area_id = a.area_id) AS total_risk
  FROM areas a
), h AS (
  SELECT DISTINCT hazard_id, area_id, survey_date FROM risk_surveys WHERE NOT is_current
), hr AS (
  SELECT h.hazard_id, h.area_id, h.survey_date, coalesce(CASE WHEN count(s.score) > 0 THEN CAST(sign(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * 2 + (count(s.score)) * 1000000) // (2 * (count(s.score)) * 1000000)) AS BIGINT) END, 0) AS coef
  FROM h LEFT JOIN s ON s.hazard_id = h.hazard_id AND s.area_id = h.area_id AND s.event_date > h.survey_date
  GROUP BY ALL
), latest AS (
  SELECT hazard_id, area_id, max(survey_date) AS current_date FROM risk_surveys WHERE is_current GROUP BY ALL
), q AS (
  SELECT r.area_id, hr.coef
  FROM risk_surveys r
  JOIN hr ON hr.hazard_id = r.hazard_id AND hr.area_id = r.area_id AND hr.survey_date = r.survey_date
  JOIN latest l ON l.hazard_id = r.hazard_id AND l.area_id = r.area_id
  WHERE NOT r.is_current
    AND date_trunc('month', r.survey_date) = date_trunc('month', l.current_date) - INTERVAL 1 MONTH
)
SELECT t.area_id, t.location, t.total_risk - avg(q.coef) AS risk_change
FROM tot t JOIN q USING (area_id)
WHERE t.total_risk IS NOT NULL
GROUP BY t.area_id, t.location, t.total_risk
