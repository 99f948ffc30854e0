-- Rows whose foreign key has no parent, for each of the thirteen references.
WITH jobs AS (
  SELECT DISTINCT building_id, project_code, stage_id, j.job_id
  FROM (SELECT building_id, project_code, stage_id, unnest(jobs) AS j FROM stages)
), doors AS (
  SELECT o.to_building_id, o.to_floor_id, o.to_room_id
  FROM (SELECT unnest(openings) AS o FROM rooms) WHERE o.kind = 'door'
)
SELECT 'buildings' AS child_table, 'areas' AS parent_table, 'area_id' AS child_columns,
       (SELECT count(*) FROM buildings c WHERE NOT EXISTS (SELECT 1 FROM areas p WHERE p.area_id = c.area_id)) AS n_orphans
UNION ALL SELECT 'hazard_impacts', 'buildings', 'building_id',
       (SELECT count(*) FROM hazard_impacts c WHERE NOT EXISTS (SELECT 1 FROM buildings p WHERE p.building_id = c.building_id))
UNION ALL SELECT 'risk_surveys', 'areas', 'area_id',
       (SELECT count(*) FROM risk_surveys c WHERE NOT EXISTS (SELECT 1 FROM areas p WHERE p.area_id = c.area_id))
UNION ALL SELECT 'projects', 'buildings', 'building_id',
       (SELECT count(*) FROM projects c WHERE NOT EXISTS (SELECT 1 FROM buildings p WHERE p.building_id = c.building_id))
UNION ALL SELECT 'projects', 'workers', 'manager_id',
       (SELECT count(*) FROM projects c WHERE NOT EXISTS (SELECT 1 FROM workers p WHERE p.worker_id = c.manager_id AND p.role = 'manager'))
UNION ALL SELECT 'stages', 'projects', 'building_id, project_code',
       (SELECT count(*) FROM stages c WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.building_id = c.building_id AND p.project_code = c.project_code))
UNION ALL SELECT 'work_shifts', 'stages', 'building_id, project_code, stage_id, job_id',
       (SELECT count(*) FROM work_shifts c WHERE NOT EXISTS (SELECT 1 FROM jobs p WHERE p.building_id = c.building_id
        AND p.project_code = c.project_code AND p.stage_id = c.stage_id AND p.job_id = c.job_id))
UNION ALL SELECT 'work_shifts', 'workers', 'worker_id',
       (SELECT count(*) FROM work_shifts c WHERE NOT EXISTS (SELECT 1 FROM workers p WHERE p.worker_id = c.worker_id))
UNION ALL SELECT 'material_orders', 'stages', 'building_id, project_code, stage_id, job_id',
       (SELECT count(*) FROM material_orders c WHERE NOT EXISTS (SELECT 1 FROM jobs p WHERE p.building_id = c.building_id
        AND p.project_code = c.project_code AND p.stage_id = c.stage_id AND p.job_id = c.job_id))
UNION ALL SELECT 'material_orders', 'materials', 'material_name, supplier_name',
       (SELECT count(*) FROM material_orders c WHERE NOT EXISTS (SELECT 1 FROM materials p
        WHERE p.material_name = c.material_name AND p.supplier_name = c.supplier_name))
UNION ALL SELECT 'rooms', 'buildings', 'building_id',
       (SELECT count(*) FROM rooms c WHERE NOT EXISTS (SELECT 1 FROM buildings p WHERE p.building_id = c.building_id))
UNION ALL SELECT 'rooms', 'rooms', 'to_building_id, to_floor_id, to_room_id',
       (SELECT count(*) FROM doors c WHERE NOT EXISTS (SELECT 1 FROM rooms p WHERE p.building_id = c.to_building_id
        AND p.floor_id = c.to_floor_id AND p.room_id = c.to_room_id))
UNION ALL SELECT 'sensor_readings', 'rooms', 'building_id, floor_id, room_id',
       (SELECT count(*) FROM sensor_readings c WHERE NOT EXISTS (SELECT 1 FROM rooms p WHERE p.building_id = c.building_id
        AND p.floor_id = c.floor_id AND p.room_id = c.room_id))
