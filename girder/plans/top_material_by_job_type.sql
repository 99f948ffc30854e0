-- Largest total quantity per job type; ties to the smallest material, then supplier.
WITH jobs AS (
  SELECT DISTINCT building_id, project_code, stage_id, j.job_id, j.job_type
  FROM (SELECT building_id, project_code, stage_id, unnest(jobs) AS j FROM stages)
), q AS (
  SELECT j.job_type, o.material_name, o.supplier_name, sum(o.quantity) AS qty
  FROM material_orders o JOIN jobs j USING (building_id, project_code, stage_id, job_id)
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY job_type ORDER BY qty DESC NULLS LAST, material_name, supplier_name) AS rn
  FROM q
)
SELECT job_type, material_name, supplier_name FROM r WHERE rn = 1 AND qty > 0
