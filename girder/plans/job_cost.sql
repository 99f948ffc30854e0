-- Labour and material cost per listed job.
WITH jobs AS (
  SELECT DISTINCT building_id, project_code, stage_id, j.job_id, j.job_type
  FROM (SELECT building_id, project_code, stage_id, unnest(jobs) AS j FROM stages)
), labour AS (
  SELECT s.building_id, s.project_code, s.stage_id, s.job_id,
         sum((s.end_time - s.start_time) / 3600 * w.hourly_wage) AS labour_cost
  FROM work_shifts s JOIN workers w ON w.worker_id = s.worker_id
  GROUP BY ALL
), material AS (
  SELECT o.building_id, o.project_code, o.stage_id, o.job_id, CAST(sum(m.unit_price * o.quantity) AS BIGINT) AS material_cost
  FROM material_orders o
  LEFT JOIN materials m ON m.material_name = o.material_name AND m.supplier_name = o.supplier_name
  GROUP BY ALL
)
SELECT j.building_id, j.project_code, j.stage_id, j.job_id, j.job_type, l.labour_cost, m.material_cost
FROM jobs j
LEFT JOIN labour l USING (building_id, project_code, stage_id, job_id)
LEFT JOIN material m USING (building_id, project_code, stage_id, job_id)
