-- Risk survey insert rules; each survey's coefficient from current or later impacts.
WITH s AS (
  SELECT i.hazard_id, b.area_id, i.event_date,
         CAST(i.level AS DECIMAL(24, 6)) - CAST(i.distance AS DECIMAL(24, 6)) / 100 AS score
  FROM hazard_impacts i JOIN buildings b ON b.building_id = i.building_id
), cur AS (
  SELECT p.hazard_id, p.area_id, CASE WHEN count(s.score) > 0 THEN CAST(sign(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * 2 + (count(s.score)) * 1000000) // (2 * (count(s.score)) * 1000000)) AS BIGINT) END AS coef
  FROM (SELECT DISTINCT hazard_id, area_id FROM risk_surveys WHERE is_current) p
  LEFT JOIN s ON s.hazard_id = p.hazard_id AND s.area_id = p.area_id
  GROUP BY p.hazard_id, p.area_id
), hist AS (
  SELECT h.hazard_id, h.area_id, h.survey_date, coalesce(CASE WHEN count(s.score) > 0 THEN CAST(sign(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * ((abs(CAST((sum(s.score)) * 1000000 AS HUGEINT)) * 2 + (count(s.score)) * 1000000) // (2 * (count(s.score)) * 1000000)) AS BIGINT) END, 0) AS coef
  FROM (SELECT DISTINCT hazard_id, area_id, survey_date FROM risk_surveys WHERE NOT is_current) h
  LEFT JOIN s ON s.hazard_id = h.hazard_id AND s.area_id = h.area_id AND s.event_date > h.survey_date
  GROUP BY h.hazard_id, h.area_id, h.survey_date
), keyed AS (
  SELECT *, CASE WHEN is_current = false THEN survey_date END AS key_date FROM risk_surveys
), spread AS (
  SELECT hazard_id, area_id, is_current, key_date, count(*) AS nd FROM (SELECT DISTINCT * FROM keyed) GROUP BY ALL
), f AS (
  SELECT k.hazard_id, k.area_id, k.survey_date, k.is_current, k.surveyor,
         CASE WHEN k.is_current THEN c.coef WHEN NOT k.is_current THEN h.coef END AS risk_coefficient,
         d.nd
  FROM keyed k
  LEFT JOIN cur c ON c.hazard_id = k.hazard_id AND c.area_id = k.area_id
  LEFT JOIN hist h ON h.hazard_id = k.hazard_id AND h.area_id = k.area_id AND h.survey_date = k.survey_date
  LEFT JOIN spread d ON d.hazard_id IS NOT DISTINCT FROM k.hazard_id AND d.area_id IS NOT DISTINCT FROM k.area_id
    AND d.is_current IS NOT DISTINCT FROM k.is_current AND d.key_date IS NOT DISTINCT FROM k.key_date
), g AS (
  SELECT f.*,
    [CASE WHEN NOT EXISTS (SELECT 1 FROM areas a WHERE a.area_id = f.area_id) THEN 'unknown_area' END,
     CASE WHEN hazard_id IS NULL OR area_id IS NULL OR survey_date IS NULL OR is_current IS NULL OR surveyor IS NULL
            OR risk_coefficient IS NULL THEN 'missing_value' END,
     CASE WHEN nd > 1 THEN 'duplicate_key' END] AS v
  FROM f
)
SELECT hazard_id, area_id, survey_date, is_current, risk_coefficient,
       list_sort(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) AS violations,
       len(list_filter(v, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM g
