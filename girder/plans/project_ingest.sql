-- Project insert rules per input row; planned stages clamped to at least five.
WITH spread AS (
  SELECT building_id, project_code, count(*) AS nd FROM (SELECT DISTINCT * FROM projects) GROUP BY ALL
), b AS (
  SELECT building_id, max(CAST(is_complete AS INTEGER)) AS any_complete FROM buildings GROUP BY ALL
), m AS (
  SELECT DISTINCT worker_id FROM workers WHERE role = 'manager'
), f AS (
  SELECT p.*,
    [CASE WHEN p.is_renovation AND b.building_id IS NOT NULL AND coalesce(b.any_complete, 0) = 0 THEN 'renovation_of_unfinished' END,
     CASE WHEN p.approved_on > p.started_on THEN 'approved_after_start' END,
     CASE WHEN p.submitted_on > p.approved_on THEN 'submitted_after_approval' END,
     CASE WHEN p.estimated_end < p.started_on THEN 'end_estimate_before_start' END,
     CASE WHEN p.ended_on < p.started_on THEN 'ended_before_start' END,
     CASE WHEN b.building_id IS NULL THEN 'unknown_building' END,
     CASE WHEN m.worker_id IS NULL THEN 'unknown_manager' END,
     CASE WHEN p.building_id IS NULL OR p.project_code IS NULL OR p.is_renovation IS NULL OR p.percent_complete IS NULL
            OR p.planned_stages IS NULL OR p.submitted_on IS NULL OR p.total_cost IS NULL OR p.manager_id IS NULL
          THEN 'missing_value' END,
     CASE WHEN s.nd > 1 THEN 'duplicate_key' END] AS v
  FROM projects p
  LEFT JOIN b ON b.building_id = p.building_id
  LEFT JOIN m ON m.worker_id = p.manager_id
  LEFT JOIN spread s ON s.building_id IS NOT DISTINCT FROM p.building_id AND s.project_code IS NOT DISTINCT FROM p.project_code
)
SELECT building_id, project_code,
       CASE WHEN planned_stages < 5 THEN 5 ELSE planned_stages END AS planned_stages,
       list_sort(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) AS violations,
       len(list_filter(v, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM f
