-- Unfinished buildings with a project at exactly 100% recorded progress.
WITH rec AS (
  SELECT building_id, project_code, count(DISTINCT stage_id) AS recorded FROM stages GROUP BY ALL
), p AS (
  SELECT p.building_id, p.project_code,
         CASE WHEN r.recorded >= 1
              THEN CAST(round(100.0 * r.recorded / CASE WHEN p.planned_stages < 5 THEN 5 ELSE p.planned_stages END) AS INTEGER)
              ELSE p.percent_complete END AS pct
  FROM projects p LEFT JOIN rec r USING (building_id, project_code)
), done AS (
  SELECT building_id, count(DISTINCT project_code) AS n FROM p WHERE pct = 100 GROUP BY ALL
)
SELECT b.building_id, d.n AS n_complete_projects
FROM buildings b JOIN done d USING (building_id)
WHERE b.is_complete = false
