-- Hazards ranked by impact count within each listed area, most frequent first.
WITH c AS (
  SELECT b.area_id, a.location, i.hazard_id, count(*) AS n_events
  FROM hazard_impacts i
  JOIN buildings b ON b.building_id = i.building_id
  JOIN areas a ON a.area_id = b.area_id
  GROUP BY ALL
), names AS (
  SELECT hazard_id, min(hazard_type) AS hazard_type FROM hazard_impacts GROUP BY hazard_id
)
SELECT c.area_id, c.location, c.hazard_id, names.hazard_type, c.n_events,
       CAST(rank() OVER (PARTITION BY c.area_id ORDER BY c.n_events DESC) AS INTEGER) AS rank
FROM c LEFT JOIN names USING (hazard_id)
