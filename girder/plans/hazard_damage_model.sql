-- Least squares of measured values over level and distance, from all pairs of a reading and an impact of that day.
WITH r AS (
  SELECT DISTINCT serial, building_id, floor_id, room_id, event_date, is_alarm, repair_type, value
  FROM sensor_readings WHERE NOT is_estimated AND isfinite(value)
), i AS (
  SELECT DISTINCT hazard_id, building_id, event_date, level, distance FROM hazard_impacts WHERE isfinite(level)
), o AS (
  SELECT i.hazard_id, CAST(i.level AS DOUBLE) AS l, CAST(i.distance AS DOUBLE) AS d, CAST(r.value AS DOUBLE) AS v
  FROM i JOIN r USING (building_id, event_date)
), s AS (
  SELECT hazard_id, count(*) AS n, avg(l) AS ml, avg(d) AS md, avg(v) AS mv, var_pop(l) AS ll, var_pop(d) AS dd,
         covar_pop(l, d) AS ld, covar_pop(l, v) AS lv, covar_pop(d, v) AS dv
  FROM o GROUP BY hazard_id
), m AS (
  SELECT *, CASE WHEN ll * dd - ld * ld > 1e-12 * ll * dd THEN ll * dd - ld * ld END AS det FROM s
), f AS (
  SELECT *, (lv * dd - dv * ld) / det AS per_level, (dv * ll - lv * ld) / det AS per_metre FROM m
)
SELECT hazard_id, any_value(n) AS n_observations, any_value(mv - per_level * ml - per_metre * md) AS base,
       any_value(per_level) AS per_level, any_value(per_metre) AS per_metre,
       round(sqrt(avg((v - mv - per_level * (l - ml) - per_metre * (d - md)) ** 2)), 6) AS rmse
FROM o JOIN f USING (hazard_id) GROUP BY hazard_id
