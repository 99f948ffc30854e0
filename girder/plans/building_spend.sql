-- Spend per building: refreshed project totals summed over its project rows.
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
  SELECT o.building_id, o.project_code, o.stage_id, sum(m.unit_price * o.quantity) AS material_cost
  FROM material_orders o
  LEFT JOIN materials m ON m.material_name = o.material_name AND m.supplier_name = o.supplier_name
  WHERE EXISTS (SELECT 1 FROM jobs j WHERE j.building_id = o.building_id AND j.project_code = o.project_code
                AND j.stage_id = o.stage_id AND j.job_id = o.job_id)
  GROUP BY ALL
), sc AS (
  SELECT k.building_id, k.project_code,
         CASE WHEN l.labour_cost IS NOT NULL AND m.material_cost IS NOT NULL
              THEN CAST(round(l.labour_cost + m.material_cost) AS BIGINT) ELSE 0 END AS cost
  FROM (SELECT DISTINCT building_id, project_code, stage_id FROM stages) k
  LEFT JOIN labour l USING (building_id, project_code, stage_id)
  LEFT JOIN material m USING (building_id, project_code, stage_id)
), pc AS (
  SELECT building_id, project_code, sum(cost) AS total FROM sc GROUP BY ALL
)
SELECT p.building_id, CAST(sum(coalesce(pc.total, p.total_cost)) AS BIGINT) AS total_spend
FROM projects p LEFT JOIN pc USING (building_id, project_code) GROUP BY p.building_id
