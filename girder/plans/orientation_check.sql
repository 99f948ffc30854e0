-- Sensors reporting an orientation outside nord, sud, est, ovest (case and trailing spaces ignored).
SELECT serial, sensor_kind, device.orientation AS orientation, count(*) AS n_readings
FROM sensor_readings
WHERE device.orientation IS NOT NULL
  AND rtrim(lower(device.orientation), ' ') NOT IN ('nord', 'sud', 'est', 'ovest')
GROUP BY ALL
