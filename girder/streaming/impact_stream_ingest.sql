-- Final impact store: per key the earliest reported row, if it breaks no insert rule.
WITH r AS (
  SELECT *, min(reported_at) OVER (PARTITION BY hazard_id, building_id, event_date) AS t0,
         row_number() OVER (PARTITION BY hazard_id, building_id, event_date ORDER BY reported_at NULLS LAST) AS rn
  FROM hazard_impacts
), ties AS (
  SELECT hazard_id, building_id, event_date, count(*) AS nd
  FROM (SELECT DISTINCT * EXCLUDE (t0, rn) FROM r WHERE reported_at IS NOT DISTINCT FROM t0)
  GROUP BY ALL
)
SELECT DISTINCT r.hazard_id, r.hazard_type, r.building_id, r.distance, r.event_date, r.level, r.reported_at
FROM r LEFT JOIN ties t ON t.hazard_id IS NOT DISTINCT FROM r.hazard_id AND t.building_id IS NOT DISTINCT FROM r.building_id
  AND t.event_date IS NOT DISTINCT FROM r.event_date
WHERE r.rn = 1 AND coalesce(t.nd, 1) = 1
  AND EXISTS (SELECT 1 FROM buildings b WHERE b.building_id = r.building_id)
  AND r.hazard_id IS NOT NULL AND r.hazard_type IS NOT NULL AND r.building_id IS NOT NULL AND r.distance IS NOT NULL
  AND r.event_date IS NOT NULL AND r.level IS NOT NULL AND r.reported_at IS NOT NULL
