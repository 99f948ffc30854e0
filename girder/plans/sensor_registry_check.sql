-- Sensors reported at several heights or orientations, by themselves or by technicians.
WITH r AS (
  SELECT serial, sensor_kind, device FROM sensor_readings UNION ALL SELECT serial, sensor_kind, device FROM service_readings
), v AS (
  SELECT serial, sensor_kind,
         list_sort(list(DISTINCT device.height) FILTER (device.height IS NOT NULL)) AS heights,
         list_sort(list(DISTINCT rtrim(lower(device.orientation), ' ')) FILTER (device.orientation IS NOT NULL)) AS orientations
  FROM r GROUP BY ALL
)
SELECT serial, sensor_kind, coalesce(heights, []) AS heights, coalesce(orientations, []) AS orientations
FROM v WHERE len(heights) > 1 OR len(orientations) > 1
