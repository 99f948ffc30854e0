-- Labour per stage: listed jobs only, each shift once per workers row of its worker.
WITH jobs AS (
  SELECT DISTINCT building_id, project_code, stage_id, j.job_id
  FROM (SELECT building_id, project_code, stage_id, unnest(jobs) AS j FROM stages)
)
SELECT s.building_id, s.project_code, s.stage_id,
       sum((s.end_time - s.start_time) / 3600 * w.hourly_wage) AS labour_cost
FROM work_shifts s
JOIN workers w ON w.worker_id = s.worker_id
WHERE EXISTS (SELECT 1 FROM jobs j WHERE j.building_id = s.building_id AND j.project_code = s.project_code
              AND j.stage_id = s.stage_id AND j.job_id = s.job_id)
GROUP BY s.building_id, s.project_code, s.stage_id
