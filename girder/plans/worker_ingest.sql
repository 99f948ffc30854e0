-- Worker insert rules.
WITH spread AS (
  SELECT worker_id, max_annual_hours, day_off, hourly_wage, count(*) AS nd FROM (SELECT DISTINCT * FROM workers) GROUP BY ALL
), f AS (
  SELECT w.*,
    [CASE WHEN w.born_on > w.hired_on THEN 'born_after_hired' END,
     CASE WHEN w.worker_id IS NULL OR w.first_name IS NULL OR w.last_name IS NULL OR w.born_on IS NULL OR w.hired_on IS NULL
            OR w.sex IS NULL OR w.max_annual_hours IS NULL OR w.day_off IS NULL OR w.hourly_wage IS NULL OR w.role IS NULL
          THEN 'missing_value' END,
     CASE WHEN length(w.worker_id) > 16 OR length(w.first_name) > 45 OR length(w.last_name) > 45 OR length(w.sex) > 45
            OR length(w.day_off) > 45 OR length(w.role) > 45 THEN 'too_long' END,
     CASE WHEN w.max_annual_hours < 0 OR w.hourly_wage < 0 THEN 'negative_value' END,
     CASE WHEN s.nd > 1 THEN 'duplicate_key' END] AS v
  FROM workers w
  LEFT JOIN spread s ON s.worker_id IS NOT DISTINCT FROM w.worker_id AND s.max_annual_hours IS NOT DISTINCT FROM w.max_annual_hours
    AND s.day_off IS NOT DISTINCT FROM w.day_off AND s.hourly_wage IS NOT DISTINCT FROM w.hourly_wage
)
SELECT worker_id, max_annual_hours, day_off, hourly_wage,
       list_sort(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) AS violations,
       len(list_filter(v, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM f
