-- Cost and progress of each project after every month in which stages of it were stored.
WITH judged AS (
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
), costed AS (
  WITH jobs AS (
    SELECT DISTINCT building_id, project_code, stage_id, j.job_id
    FROM (SELECT building_id, project_code, stage_id, unnest(jobs) AS j FROM stages)
  ), labour AS (
    SELECT s.building_id, s.project_code, s.stage_id,
           sum((s.end_time - s.start_time) / 3600 * w.hourly_wage) AS labour_cost
    FROM work_shifts s JOIN workers w ON w.worker_id = s.worker_id
    WHERE EXISTS (SELECT 1 FROM jobs j WHERE j.building_id = s.building_id AND j.project_code = s.project_code
                  AND j.stage_id = s.stage_id AND j.job_id = s.job_id)
    GROUP BY ALL
  ), material AS (
    SELECT o.building_id, o.project_code, o.stage_id, CAST(sum(m.unit_price * o.quantity) AS BIGINT) AS material_cost
    FROM material_orders o
    LEFT JOIN materials m ON m.material_name = o.material_name AND m.supplier_name = o.supplier_name
    WHERE EXISTS (SELECT 1 FROM jobs j WHERE j.building_id = o.building_id AND j.project_code = o.project_code
                  AND j.stage_id = o.stage_id AND j.job_id = o.job_id)
    GROUP BY ALL
  ), keys AS (
    SELECT DISTINCT building_id, project_code, stage_id FROM stages
  )
  SELECT k.building_id, k.project_code, k.stage_id, l.labour_cost, m.material_cost,
         CASE WHEN l.labour_cost IS NOT NULL AND m.material_cost IS NOT NULL
              THEN CAST(round(l.labour_cost + m.material_cost) AS BIGINT) ELSE 0 END AS cost
  FROM keys k
  LEFT JOIN labour l USING (building_id, project_code, stage_id)
  LEFT JOIN material m USING (building_id, project_code, stage_id)
), monthly AS (
  SELECT CAST(date_trunc('month', recorded_at) AS DATE) AS month, building_id, project_code, count(*) AS n_new, sum(cost) AS cost
  FROM judged JOIN costed USING (building_id, project_code, stage_id)
  WHERE accepted GROUP BY ALL
), running AS (
  SELECT month, building_id, project_code, n_new, CAST(sum(n_new) OVER w AS BIGINT) AS n_stages, CAST(sum(cost) OVER w AS BIGINT) AS total_cost
  FROM monthly WINDOW w AS (PARTITION BY building_id, project_code ORDER BY month)
), planned AS (
  SELECT building_id, project_code, greatest(max(planned_stages), 5) AS planned FROM projects GROUP BY ALL
)
SELECT month, building_id, project_code, n_new, n_stages, total_cost, CAST(round(100 * n_stages / planned) AS INT) AS percent_complete
FROM running JOIN planned USING (building_id, project_code)
