-- Order insert rules; totals recomputed from the price list.
WITH jobs AS (
  SELECT DISTINCT building_id, project_code, stage_id, j.job_id
  FROM (SELECT building_id, project_code, stage_id, unnest(jobs) AS j FROM stages)
), spread AS (
  SELECT lot_code, building_id, project_code, stage_id, job_id, material_name, supplier_name, count(*) AS nd
  FROM (SELECT DISTINCT * FROM material_orders) GROUP BY ALL
), f AS (
  SELECT o.lot_code, o.material_name, o.supplier_name, o.quantity, m.unit_price * o.quantity AS total_cost,
    [CASE WHEN m.unit_price IS NULL THEN 'unknown_material' END,
     CASE WHEN NOT EXISTS (SELECT 1 FROM jobs j WHERE j.building_id = o.building_id AND j.project_code = o.project_code
                           AND j.stage_id = o.stage_id AND j.job_id = o.job_id) THEN 'unknown_job' END,
     CASE WHEN o.lot_code IS NULL OR o.building_id IS NULL OR o.project_code IS NULL OR o.stage_id IS NULL OR o.job_id IS NULL
            OR o.material_name IS NULL OR o.supplier_name IS NULL OR o.quantity IS NULL OR o.ordered_on IS NULL
          THEN 'missing_value' END,
     CASE WHEN s.nd > 1 THEN 'duplicate_key' END] AS v
  FROM material_orders o
  LEFT JOIN materials m ON m.material_name = o.material_name AND m.supplier_name = o.supplier_name
  LEFT JOIN spread s ON s.lot_code IS NOT DISTINCT FROM o.lot_code AND s.building_id IS NOT DISTINCT FROM o.building_id
    AND s.project_code IS NOT DISTINCT FROM o.project_code AND s.stage_id IS NOT DISTINCT FROM o.stage_id
    AND s.job_id IS NOT DISTINCT FROM o.job_id AND s.material_name IS NOT DISTINCT FROM o.material_name
    AND s.supplier_name IS NOT DISTINCT FROM o.supplier_name
)
SELECT lot_code, material_name, supplier_name, quantity, total_cost,
       list_sort(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) AS violations,
       len(list_filter(v, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM f
