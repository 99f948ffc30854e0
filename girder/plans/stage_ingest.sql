-- Stage insert rules; the earliest recorded row of a key is kept (identical ties kept once).
WITH r AS (
  SELECT *, min(recorded_at) OVER (PARTITION BY building_id, project_code, stage_id) AS t0,
         row_number() OVER (PARTITION BY building_id, project_code, stage_id ORDER BY recorded_at NULLS LAST) AS rn
  FROM stages
), ties AS (
  SELECT building_id, project_code, stage_id, count(*) AS nd
  FROM (SELECT DISTINCT building_id, project_code, stage_id, started_on, estimated_end, ended_on, jobs, recorded_at
        FROM r WHERE recorded_at IS NOT DISTINCT FROM t0)
  GROUP BY ALL
), f AS (
  SELECT r.*,
    [CASE WHEN NOT EXISTS (SELECT 1 FROM projects p WHERE p.building_id = r.building_id AND p.project_code = r.project_code)
          THEN 'unknown_project' END,
     CASE WHEN r.building_id IS NULL OR r.project_code IS NULL OR r.stage_id IS NULL OR r.started_on IS NULL
            OR r.estimated_end IS NULL OR r.ended_on IS NULL THEN 'missing_value' END,
     CASE WHEN r.rn > 1 OR t.nd > 1 THEN 'duplicate_key' END] AS v
  FROM r LEFT JOIN ties t ON t.building_id IS NOT DISTINCT FROM r.building_id
    AND t.project_code IS NOT DISTINCT FROM r.project_code AND t.stage_id IS NOT DISTINCT FROM r.stage_id
)
SELECT building_id, project_code, stage_id, recorded_at,
       list_sort(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) AS violations,
       len(list_filter(v, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM f
