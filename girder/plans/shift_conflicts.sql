-- Overlapping shifts of a worker's day, found by comparing all pairs, and work on days off.
WITH s AS (
  SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM work_shifts)
), pairs AS (
  SELECT a.worker_id, a.shift_date, count(*) AS n
  FROM s a JOIN s b ON a.worker_id = b.worker_id AND a.shift_date = b.shift_date AND a.id < b.id
    AND a.start_time < b.end_time AND b.start_time < a.end_time
    AND a.start_time < a.end_time AND b.start_time < b.end_time
  GROUP BY ALL
), days AS (
  SELECT worker_id, shift_date, count(*) AS n_shifts,
         EXISTS (SELECT 1 FROM workers w WHERE w.worker_id = s.worker_id AND lower(trim(w.day_off)) = lower(dayname(s.shift_date))) AS on_day_off
  FROM s GROUP BY worker_id, shift_date
)
SELECT worker_id, shift_date, n_shifts, coalesce(n, 0) AS n_overlaps, on_day_off
FROM days LEFT JOIN pairs USING (worker_id, shift_date)
WHERE n > 0 OR on_day_off
