-- Average floors per building by safety level; buildings without floors left out.
WITH f AS (
  SELECT building_id, count(*) AS n_floors
  FROM (SELECT DISTINCT building_id, floor_id FROM rooms) GROUP BY ALL
)
SELECT b.safety_level, avg(f.n_floors) AS avg_floors
FROM f JOIN buildings b USING (building_id)
GROUP BY b.safety_level
ORDER BY b.safety_level NULLS FIRST
