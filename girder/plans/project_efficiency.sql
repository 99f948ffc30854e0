-- Planned and worked hours, and material costs at the order's and at the cheapest supplier, per project.
WITH p AS (
  SELECT DISTINCT building_id, project_code FROM projects
), h AS (
  SELECT building_id, project_code, sum(job.hours_required) AS planned_hours
  FROM (SELECT DISTINCT building_id, project_code, stage_id, unnest(jobs) AS job FROM stages) GROUP BY ALL
), w AS (
  SELECT building_id, project_code, sum(end_time - start_time) / 3600 AS worked_hours FROM (SELECT DISTINCT * FROM work_shifts) GROUP BY ALL
), o AS (
  SELECT o.building_id, o.project_code, sum(o.quantity * m.price) AS material_cost, sum(o.quantity * l.price) AS cheapest_cost
  FROM (SELECT DISTINCT * FROM material_orders) o
  JOIN (SELECT material_name, supplier_name, max(unit_price) AS price FROM materials GROUP BY ALL) m USING (material_name, supplier_name)
  JOIN (SELECT material_name, min(unit_price) AS price FROM materials GROUP BY ALL) l USING (material_name)
  WHERE o.quantity * m.price IS NOT NULL GROUP BY ALL
)
SELECT p.building_id, p.project_code, CAST(h.planned_hours AS BIGINT) AS planned_hours, w.worked_hours, CAST(o.material_cost AS BIGINT) AS material_cost,
       CAST(o.cheapest_cost AS BIGINT) AS cheapest_cost, CAST(o.material_cost - o.cheapest_cost AS BIGINT) AS saving
FROM p LEFT JOIN h USING (building_id, project_code) LEFT JOIN w USING (building_id, project_code) LEFT JOIN o USING (building_id, project_code)
