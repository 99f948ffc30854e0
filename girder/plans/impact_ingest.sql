-- Impact insert rules; the earliest reported row of a key is kept (identical ties kept once).
WITH r AS (
  SELECT *, min(reported_at) OVER (PARTITION BY hazard_id, building_id, event_date) AS t0,
         row_number() OVER (PARTITION BY hazard_id, building_id, event_date ORDER BY reported_at NULLS LAST) AS rn
  FROM hazard_impacts
), ties AS (
  SELECT hazard_id, building_id, event_date, count(*) AS nd
  FROM (SELECT DISTINCT * EXCLUDE (t0, rn) FROM r WHERE reported_at IS NOT DISTINCT FROM t0)
  GROUP BY ALL
), f AS (
  SELECT r.*,
    [CASE WHEN NOT EXISTS (SELECT 1 FROM buildings b WHERE b.building_id = r.building_id) THEN 'unknown_building' END,
     CASE WHEN r.hazard_id IS NULL OR r.hazard_type IS NULL OR r.building_id IS NULL OR r.distance IS NULL
            OR r.event_date IS NULL OR r.level IS NULL OR r.reported_at IS NULL THEN 'missing_value' END,
     CASE WHEN r.rn > 1 OR t.nd > 1 THEN 'duplicate_key' END] AS v
  FROM r LEFT JOIN ties t ON t.hazard_id IS NOT DISTINCT FROM r.hazard_id AND t.building_id IS NOT DISTINCT FROM r.building_id
    AND t.event_date IS NOT DISTINCT FROM r.event_date
)
SELECT hazard_id, building_id, event_date, reported_at,
       list_sort(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) AS violations,
       len(list_filter(v, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM f
