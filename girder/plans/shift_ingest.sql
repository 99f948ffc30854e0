-- Shift insert rules; one shift per worker per job.
WITH jobs AS (
  SELECT DISTINCT building_id, project_code, stage_id, j.job_id
  FROM (SELECT building_id, project_code, stage_id, unnest(jobs) AS j FROM stages)
), spread AS (
  SELECT building_id, project_code, stage_id, job_id, worker_id, count(*) AS nd FROM (SELECT DISTINCT * FROM work_shifts) GROUP BY ALL
), f AS (
  SELECT s.*,
    [CASE WHEN NOT EXISTS (SELECT 1 FROM jobs j WHERE j.building_id = s.building_id AND j.project_code = s.project_code
                           AND j.stage_id = s.stage_id AND j.job_id = s.job_id) THEN 'unknown_job' END,
     CASE WHEN NOT EXISTS (SELECT 1 FROM workers w WHERE w.worker_id = s.worker_id) THEN 'unknown_worker' END,
     CASE WHEN s.building_id IS NULL OR s.project_code IS NULL OR s.stage_id IS NULL OR s.job_id IS NULL OR s.worker_id IS NULL
            OR s.shift_date IS NULL OR s.start_time IS NULL OR s.end_time IS NULL THEN 'missing_value' END,
     CASE WHEN d.nd > 1 THEN 'duplicate_key' END] AS v
  FROM work_shifts s
  LEFT JOIN spread d ON d.building_id IS NOT DISTINCT FROM s.building_id AND d.project_code IS NOT DISTINCT FROM s.project_code
    AND d.stage_id IS NOT DISTINCT FROM s.stage_id AND d.job_id IS NOT DISTINCT FROM s.job_id AND d.worker_id IS NOT DISTINCT FROM s.worker_id
)
SELECT building_id, project_code, stage_id, job_id, worker_id, shift_date,
       list_sort(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) AS violations,
       len(list_filter(v, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM f
