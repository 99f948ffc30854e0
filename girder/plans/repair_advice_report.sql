-- Repair advice: wear x exposure x cost estimate, one row per room and repair type.
WITH u AS (
  SELECT DISTINCT serial, building_id, floor_id, room_id, event_date, is_estimated, is_alarm, repair_type, value
  FROM sensor_readings
), sc AS (
  SELECT u.serial, u.building_id, u.floor_id, u.room_id, u.event_date, u.repair_type,
         10 - i.level AS post_impact, 7 * (10 - u.value) AS baseline
  FROM u LEFT JOIN hazard_impacts i ON i.building_id = u.building_id AND i.event_date = u.event_date
), g AS (
  SELECT serial, repair_type,
         CAST(sum(CAST(post_impact AS DECIMAL(24, 6))) % 10 AS DOUBLE) AS post_impact_index,
         CAST(sum(CAST(baseline AS DECIMAL(24, 6))) % 10 AS DOUBLE) AS baseline_index,
         max(event_date) AS last_date
  FROM sc GROUP BY serial, repair_type
), rr AS (
  SELECT serial, repair_type, building_id, floor_id, room_id,
         row_number() OVER (PARTITION BY serial, repair_type
                            ORDER BY event_date DESC, building_id DESC, floor_id DESC, room_id DESC) AS rn
  FROM sc
), wear AS (
  SELECT g.*, rr.building_id, rr.floor_id, rr.room_id
  FROM g JOIN rr ON rr.serial = g.serial AND rr.repair_type IS NOT DISTINCT FROM g.repair_type AND rr.rn = 1
), c AS (
  SELECT b.area_id, i.hazard_id, count(*) AS n
  FROM hazard_impacts i JOIN buildings b ON b.building_id = i.building_id GROUP BY ALL
), p AS (
  SELECT area_id, hazard_id, 100.0 * n / sum(n) OVER (PARTITION BY area_id) AS probability FROM c
), sa AS (
  SELECT DISTINCT r.serial, b.area_id
  FROM sensor_readings r JOIN buildings b ON b.building_id = r.building_id
  WHERE b.area_id IN (SELECT area_id FROM areas)
), expo AS (
  SELECT DISTINCT sa.serial, p.hazard_id, p.probability FROM sa JOIN p USING (area_id)
), jobs AS (
  SELECT DISTINCT building_id, project_code, stage_id, j.job_id, j.job_type
  FROM (SELECT building_id, project_code, stage_id, unnest(jobs) AS j FROM stages)
), labour AS (
  SELECT s.building_id, s.project_code, s.stage_id, s.job_id,
         sum((s.end_time - s.start_time) / 3600 * w.hourly_wage) AS labour_cost
  FROM work_shifts s JOIN workers w ON w.worker_id = s.worker_id GROUP BY ALL
), material AS (
  SELECT o.building_id, o.project_code, o.stage_id, o.job_id, sum(m.unit_price * o.quantity) AS material_cost
  FROM material_orders o
  LEFT JOIN materials m ON m.material_name = o.material_name AND m.supplier_name = o.supplier_name
  GROUP BY ALL
), est AS (
  SELECT j.job_type, avg(l.labour_cost + m.material_cost) AS expected_cost
  FROM jobs j
  JOIN labour l USING (building_id, project_code, stage_id, job_id)
  JOIN material m USING (building_id, project_code, stage_id, job_id)
  WHERE l.labour_cost IS NOT NULL AND m.material_cost IS NOT NULL
    AND j.job_type IN (SELECT repair_type FROM sensor_readings WHERE repair_type IS NOT NULL)
  GROUP BY j.job_type
), joined AS (
  SELECT w.*, e.hazard_id, e.probability, est.expected_cost,
         row_number() OVER (PARTITION BY w.building_id, w.floor_id, w.room_id, w.repair_type
                            ORDER BY e.probability DESC, w.last_date DESC, w.serial, e.hazard_id DESC) AS rn
  FROM wear w JOIN expo e ON e.serial = w.serial JOIN est ON est.job_type = w.repair_type
)
SELECT building_id, floor_id, room_id, repair_type, last_date,
       CAST(round(post_impact_index) AS BIGINT) AS post_impact_index,
       CAST(round(baseline_index) AS BIGINT) AS baseline_index,
       CAST(round(probability) AS BIGINT) AS probability,
       CAST(round(expected_cost) AS BIGINT) AS expected_cost,
       CAST(rank() OVER (ORDER BY probability DESC) AS BIGINT) AS priority
FROM joined WHERE rn = 1
