-- Rows of each child table referring to the buildings listed for deletion (here: every building).
WITH ids AS (SELECT DISTINCT building_id FROM buildings), refs AS (
  SELECT building_id, 'projects' AS child_table FROM projects
  UNION ALL SELECT building_id, 'hazard_impacts' FROM hazard_impacts
  UNION ALL SELECT building_id, 'rooms' FROM rooms
  UNION ALL SELECT building_id, 'sensor_readings' FROM sensor_readings
)
SELECT building_id, child_table, count(*) AS n_refs
FROM refs WHERE building_id IN (SELECT building_id FROM ids)
GROUP BY ALL
