-- Orders priced from the exact (material, supplier) price.
SELECT o.lot_code, o.building_id, o.project_code, o.stage_id, o.job_id, o.material_name, o.supplier_name,
       o.quantity, m.unit_price * o.quantity AS total_cost
FROM material_orders o
LEFT JOIN materials m ON m.material_name = o.material_name AND m.supplier_name = o.supplier_name
