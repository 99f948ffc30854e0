-- Percent of (clamped) planned stages recorded per projects row.
WITH rec AS (
  SELECT building_id, project_code, count(DISTINCT stage_id) AS recorded FROM stages GROUP BY ALL
), p AS (
  SELECT building_id, project_code, percent_complete,
         CASE WHEN planned_stages < 5 THEN 5 ELSE planned_stages END AS planned_stages
  FROM projects
)
SELECT p.building_id, p.project_code, p.planned_stages,
       CASE WHEN r.recorded >= 1 THEN CAST(round(100.0 * r.recorded / p.planned_stages) AS INTEGER)
            ELSE p.percent_complete END AS percent_complete
FROM p LEFT JOIN rec r USING (building_id, project_code)
