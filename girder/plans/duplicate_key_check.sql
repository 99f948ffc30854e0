-- Keys held by two or more rows in every table, with row and distinct-row counts.
WITH k AS (
  SELECT 'areas' AS table_name, concat_ws('|', coalesce(CAST(area_id AS VARCHAR), '')) AS key_text, md5(CAST(t AS VARCHAR)) AS row_hash FROM areas t
  UNION ALL SELECT 'buildings', concat_ws('|', coalesce(CAST(building_id AS VARCHAR), '')), md5(CAST(t AS VARCHAR)) FROM buildings t
  UNION ALL SELECT 'hazard_impacts', concat_ws('|', coalesce(CAST(hazard_id AS VARCHAR), ''), coalesce(CAST(building_id AS VARCHAR), ''),
                   coalesce(CAST(event_date AS VARCHAR), '')), md5(CAST(t AS VARCHAR)) FROM hazard_impacts t
  UNION ALL SELECT 'risk_surveys', concat_ws('|', coalesce(CAST(hazard_id AS VARCHAR), ''), coalesce(CAST(area_id AS VARCHAR), ''),
                   coalesce(CAST(is_current AS VARCHAR), ''))
                   || CASE WHEN is_current = false THEN '|' || coalesce(CAST(survey_date AS VARCHAR), '') ELSE '' END,
                   md5(CAST(t AS VARCHAR)) FROM risk_surveys t
  UNION ALL SELECT 'projects', concat_ws('|', coalesce(CAST(building_id AS VARCHAR), ''), coalesce(project_code, '')),
                   md5(CAST(t AS VARCHAR)) FROM projects t
  UNION ALL SELECT 'stages', concat_ws('|', coalesce(CAST(building_id AS VARCHAR), ''), coalesce(project_code, ''), coalesce(stage_id, '')),
                   md5(CAST(t AS VARCHAR)) FROM stages t
  UNION ALL SELECT 'workers', concat_ws('|', coalesce(worker_id, ''), coalesce(CAST(max_annual_hours AS VARCHAR), ''),
                   coalesce(day_off, ''), coalesce(CAST(hourly_wage AS VARCHAR), '')), md5(CAST(t AS VARCHAR)) FROM workers t
  UNION ALL SELECT 'work_shifts', concat_ws('|', coalesce(CAST(building_id AS VARCHAR), ''), coalesce(project_code, ''), coalesce(stage_id, ''),
                   coalesce(job_id, ''), coalesce(worker_id, '')), md5(CAST(t AS VARCHAR)) FROM work_shifts t
  UNION ALL SELECT 'materials', concat_ws('|', coalesce(material_name, ''), coalesce(supplier_name, '')), md5(CAST(t AS VARCHAR)) FROM materials t
  UNION ALL SELECT 'material_orders', concat_ws('|', coalesce(lot_code, ''), coalesce(CAST(building_id AS VARCHAR), ''), coalesce(project_code, ''),
                   coalesce(stage_id, ''), coalesce(job_id, ''), coalesce(material_name, ''), coalesce(supplier_name, '')),
                   md5(CAST(t AS VARCHAR)) FROM material_orders t
  UNION ALL SELECT 'rooms', concat_ws('|', coalesce(CAST(building_id AS VARCHAR), ''), coalesce(CAST(floor_id AS VARCHAR), ''),
                   coalesce(CAST(room_id AS VARCHAR), '')), md5(CAST(t AS VARCHAR)) FROM rooms t
  UNION ALL SELECT 'sensor_readings', concat_ws('|', coalesce(serial, ''), coalesce(CAST(building_id AS VARCHAR), ''), coalesce(CAST(floor_id AS VARCHAR), ''),
                   coalesce(CAST(room_id AS VARCHAR), ''), coalesce(CAST(event_date AS VARCHAR), '')), md5(CAST(t AS VARCHAR)) FROM sensor_readings t
)
SELECT table_name, key_text, count(*) AS n_rows, count(DISTINCT row_hash) AS n_distinct
FROM k GROUP BY table_name, key_text HAVING count(*) >= 2
