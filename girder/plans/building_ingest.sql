-- Building insert rules, including unfinished buildings with a completed project.
WITH rec AS (
  SELECT building_id, project_code, count(DISTINCT stage_id) AS recorded FROM stages GROUP BY ALL
), p AS (
  SELECT p.building_id,
         CASE WHEN r.recorded >= 1
              THEN CAST(round(100.0 * r.recorded / CASE WHEN p.planned_stages < 5 THEN 5 ELSE p.planned_stages END) AS INTEGER)
              ELSE p.percent_complete END AS pct
  FROM projects p LEFT JOIN rec r USING (building_id, project_code)
), spread AS (
  SELECT building_id, count(*) AS nd FROM (SELECT DISTINCT * FROM buildings) GROUP BY ALL
), f AS (
  SELECT b.*,
    [CASE WHEN b.is_complete = false AND EXISTS (SELECT 1 FROM p WHERE p.building_id = b.building_id AND p.pct = 100)
          THEN 'complete_project_on_unfinished' END,
     CASE WHEN NOT EXISTS (SELECT 1 FROM areas a WHERE a.area_id = b.area_id) THEN 'unknown_area' END,
     CASE WHEN b.safety_level < 0 THEN 'negative_value' END,
     CASE WHEN b.building_id IS NULL OR b.building_type IS NULL OR b.area_id IS NULL OR b.safety_level IS NULL
            OR b.is_complete IS NULL THEN 'missing_value' END,
     CASE WHEN s.nd > 1 THEN 'duplicate_key' END] AS v
  FROM buildings b LEFT JOIN spread s ON s.building_id IS NOT DISTINCT FROM b.building_id
)
SELECT building_id,
       list_sort(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) AS violations,
       len(list_filter(v, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM f
