-- Distinct workers per area and project, ranked within the area.
WITH m AS (
  SELECT b.area_id, s.project_code, count(DISTINCT s.worker_id) AS n_workers
  FROM work_shifts s
  JOIN buildings b ON b.building_id = s.building_id
  WHERE EXISTS (SELECT 1 FROM projects p WHERE p.building_id = s.building_id AND p.project_code = s.project_code)
  GROUP BY ALL
)
SELECT area_id, project_code, n_workers,
       CAST(rank() OVER (PARTITION BY area_id ORDER BY n_workers DESC) AS INTEGER) AS rank
FROM m
