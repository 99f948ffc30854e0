-- Calls for a repair that no job of that type in the building has ended after.
WITH c AS (
  SELECT building_id, rtrim(lower(repair_type), ' ') AS repair_type, serial, sensor_kind, event_date
  FROM sensor_readings WHERE is_alarm AND NOT is_estimated AND rtrim(repair_type, ' ') <> ''
), j AS (
  SELECT building_id, ended_on, rtrim(lower(job.job_type), ' ') AS repair_type
  FROM (SELECT building_id, ended_on, unnest(jobs) AS job FROM stages)
), r AS (
  SELECT building_id, repair_type, max(ended_on) AS last_repair, bool_or(ended_on IS NULL) AS in_progress FROM j GROUP BY ALL
), o AS (
  SELECT * FROM c WHERE NOT EXISTS (
    SELECT 1 FROM j WHERE j.building_id = c.building_id AND j.repair_type = c.repair_type AND j.ended_on > c.event_date)
)
SELECT o.building_id, o.repair_type, count(DISTINCT {'s': o.serial, 'k': o.sensor_kind}) AS n_sensors,
       min(o.event_date) AS first_call, max(o.event_date) AS last_call,
       any_value(r.last_repair) AS last_repair, coalesce(bool_or(r.in_progress), false) AS in_progress
FROM o LEFT JOIN r ON r.building_id = o.building_id AND r.repair_type = o.repair_type
GROUP BY o.building_id, o.repair_type
