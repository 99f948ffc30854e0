-- Negative unsigned values and strings longer than their declared width.
SELECT 'areas' AS table_name, 'location' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM areas WHERE length(location) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'risk_surveys' AS table_name, 'surveyor' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM risk_surveys WHERE length(surveyor) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'materials' AS table_name, 'material_name' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM materials WHERE length(material_name) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'materials' AS table_name, 'supplier_name' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM materials WHERE length(supplier_name) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'materials' AS table_name, 'category' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM materials WHERE length(category) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'buildings' AS table_name, 'safety_level' AS column_name, 'negative' AS rule, count(*) AS n_bad FROM buildings WHERE safety_level < 0 HAVING count(*) > 0
UNION ALL
SELECT 'buildings' AS table_name, 'building_type' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM buildings WHERE length(building_type) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'hazard_impacts' AS table_name, 'hazard_type' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM hazard_impacts WHERE length(hazard_type) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'workers' AS table_name, 'worker_id' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM workers WHERE length(worker_id) > 16 HAVING count(*) > 0
UNION ALL
SELECT 'workers' AS table_name, 'first_name' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM workers WHERE length(first_name) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'workers' AS table_name, 'last_name' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM workers WHERE length(last_name) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'workers' AS table_name, 'sex' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM workers WHERE length(sex) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'workers' AS table_name, 'day_off' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM workers WHERE length(day_off) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'workers' AS table_name, 'role' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM workers WHERE length(role) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'projects' AS table_name, 'project_code' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM projects WHERE length(project_code) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'projects' AS table_name, 'manager_id' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM projects WHERE length(manager_id) > 16 HAVING count(*) > 0
UNION ALL
SELECT 'stages' AS table_name, 'project_code' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM stages WHERE length(project_code) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'stages' AS table_name, 'stage_id' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM stages WHERE length(stage_id) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'work_shifts' AS table_name, 'project_code' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM work_shifts WHERE length(project_code) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'work_shifts' AS table_name, 'stage_id' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM work_shifts WHERE length(stage_id) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'work_shifts' AS table_name, 'job_id' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM work_shifts WHERE length(job_id) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'work_shifts' AS table_name, 'worker_id' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM work_shifts WHERE length(worker_id) > 16 HAVING count(*) > 0
UNION ALL
SELECT 'material_orders' AS table_name, 'lot_code' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM material_orders WHERE length(lot_code) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'material_orders' AS table_name, 'project_code' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM material_orders WHERE length(project_code) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'material_orders' AS table_name, 'stage_id' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM material_orders WHERE length(stage_id) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'material_orders' AS table_name, 'job_id' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM material_orders WHERE length(job_id) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'material_orders' AS table_name, 'material_name' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM material_orders WHERE length(material_name) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'material_orders' AS table_name, 'supplier_name' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM material_orders WHERE length(supplier_name) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'rooms' AS table_name, 'floor_shape' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM rooms WHERE length(floor_shape) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'sensor_readings' AS table_name, 'serial' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM sensor_readings WHERE length(serial) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'sensor_readings' AS table_name, 'sensor_kind' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM sensor_readings WHERE length(sensor_kind) > 45 HAVING count(*) > 0
UNION ALL
SELECT 'sensor_readings' AS table_name, 'repair_type' AS column_name, 'too_long' AS rule, count(*) AS n_bad FROM sensor_readings WHERE length(repair_type) > 45 HAVING count(*) > 0
