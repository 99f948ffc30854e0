-- Final project roll-up: stage count, summed stage cost and progress per project with stages.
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
, sc AS (
  SELECT k.building_id, k.project_code, k.stage_id,
         CASE WHEN l.labour_cost IS NOT NULL AND m.material_cost IS NOT NULL
              THEN CAST(round(l.labour_cost + m.material_cost) AS BIGINT) ELSE 0 END AS cost
  FROM keys k
  LEFT JOIN labour l USING (building_id, project_code, stage_id)
  LEFT JOIN material m USING (building_id, project_code, stage_id)
), planned AS (
  SELECT building_id, project_code, max(CASE WHEN planned_stages < 5 THEN 5 ELSE planned_stages END) AS planned
  FROM projects GROUP BY ALL
), r AS (
  SELECT building_id, project_code, count(DISTINCT stage_id) AS n_stages, CAST(sum(cost) AS BIGINT) AS total_cost
  FROM sc GROUP BY ALL
)
SELECT r.building_id, r.project_code, r.n_stages, r.total_cost,
       CAST(round(100.0 * r.n_stages / p.planned) AS INTEGER) AS percent_complete
FROM r LEFT JOIN planned p USING (building_id, project_code)
