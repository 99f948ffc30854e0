-- Sensor registry from the latest device report per sensor.
WITH latest AS (
  SELECT serial, sensor_kind, device.height AS height, device.orientation AS orientation,
         row_number() OVER (PARTITION BY serial, sensor_kind
                            ORDER BY received_at DESC, device.height DESC NULLS LAST,
                                     device.orientation DESC NULLS LAST) AS rn
  FROM sensor_readings WHERE device IS NOT NULL
), counts AS (
  SELECT serial, sensor_kind, count(*) AS n_readings, min(event_date) AS first_date, max(event_date) AS last_date
  FROM sensor_readings GROUP BY serial, sensor_kind
)
SELECT c.serial, c.sensor_kind, l.height, l.orientation, c.n_readings, c.first_date, c.last_date
FROM counts c LEFT JOIN latest l ON l.serial = c.serial AND l.sensor_kind = c.sensor_kind AND l.rn = 1
