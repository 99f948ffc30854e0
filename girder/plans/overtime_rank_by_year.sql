-- Overtime per worker and calendar year, dense-ranked within the year.
WITH h AS (
  SELECT worker_id, CAST(year(shift_date) AS INTEGER) AS year,
         sum(floor(end_time / 3600) - floor(start_time / 3600)) AS hours
  FROM work_shifts GROUP BY ALL
), c AS (
  SELECT worker_id, max(max_annual_hours) AS cap FROM workers GROUP BY ALL
), o AS (
  SELECT h.worker_id, h.year, CAST(greatest(h.hours - c.cap, 0) AS BIGINT) AS overtime_hours
  FROM h JOIN c USING (worker_id)
)
SELECT worker_id, year, overtime_hours,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY overtime_hours DESC) AS INTEGER) AS rank
FROM o
