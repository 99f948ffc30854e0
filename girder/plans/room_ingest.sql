-- Room insert rules.
WITH spread AS (
  SELECT building_id, floor_id, room_id, count(*) AS nd FROM (SELECT DISTINCT * FROM rooms) GROUP BY ALL
), f AS (
  SELECT r.*,
    [CASE WHEN NOT EXISTS (SELECT 1 FROM buildings b WHERE b.building_id = r.building_id) THEN 'unknown_building' END,
     CASE WHEN r.building_id IS NULL OR r.floor_id IS NULL OR r.room_id IS NULL OR r.floor_shape IS NULL OR r.length IS NULL
            OR r.width IS NULL OR r.min_height IS NULL OR r.max_height IS NULL THEN 'missing_value' END,
     CASE WHEN s.nd > 1 THEN 'duplicate_key' END] AS v
  FROM rooms r
  LEFT JOIN spread s ON s.building_id IS NOT DISTINCT FROM r.building_id AND s.floor_id IS NOT DISTINCT FROM r.floor_id
    AND s.room_id IS NOT DISTINCT FROM r.room_id
)
SELECT building_id, floor_id, room_id,
       list_sort(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) AS violations,
       len(list_filter(v, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM f
