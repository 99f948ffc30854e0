-- Material cost per stage from priced orders of listed jobs.
WITH jobs AS (
  SELECT DISTINCT building_id, project_code, stage_id, j.job_id
  FROM (SELECT building_id, project_code, stage_id, unnest(jobs) AS j FROM stages)
), priced AS (
  SELECT o.*, m.unit_price * o.quantity AS priced_total
  FROM material_orders o
  LEFT JOIN materials m ON m.material_name = o.material_name AND m.supplier_name = o.supplier_name
)
SELECT p.building_id, p.project_code, p.stage_id, CAST(sum(p.priced_total) AS BIGINT) AS material_cost
FROM priced p
WHERE EXISTS (SELECT 1 FROM jobs j WHERE j.building_id = p.building_id AND j.project_code = p.project_code
              AND j.stage_id = p.stage_id AND j.job_id = p.job_id)
GROUP BY p.building_id, p.project_code, p.stage_id
