-- Whole hours worked minus the annual cap, floored at 0, dense-ranked descending.
WITH h AS (
  SELECT worker_id, sum(floor(end_time / 3600) - floor(start_time / 3600)) AS hours FROM work_shifts GROUP BY ALL
), c AS (
  SELECT worker_id, max(max_annual_hours) AS cap FROM workers GROUP BY ALL
), o AS (
  SELECT h.worker_id, CAST(greatest(h.hours - c.cap, 0) AS BIGINT) AS overtime_hours FROM h JOIN c USING (worker_id)
)
SELECT worker_id, overtime_hours, CAST(dense_rank() OVER (ORDER BY overtime_hours DESC) AS INTEGER) AS rank FROM o
