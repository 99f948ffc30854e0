-- Per building and month with a gyroscope alarm: the forecast from all alarms up to its end, and the next day on which values reach 100.
WITH a AS (
  SELECT building_id, event_date, value, CAST(value AS DECIMAL(24, 6)) AS exact
  FROM sensor_readings WHERE is_alarm AND NOT is_estimated AND sensor_kind = 'gyroscope'
), st AS (
  SELECT m.building_id, m.month, count(*) AS n, min(a.event_date) AS first_date, max(a.event_date) AS last_date,
         sum(a.exact) AS total, min(a.value) AS min_value, max(a.value) AS max_value
  FROM (SELECT DISTINCT building_id, CAST(date_trunc('month', event_date) AS DATE) AS month FROM a) m
  JOIN a ON a.building_id = m.building_id AND a.event_date < m.month + INTERVAL 1 MONTH
  GROUP BY ALL
), days AS (
  SELECT d.building_id, d.event_date, sum(a.exact) AS total
  FROM (SELECT DISTINCT building_id, event_date FROM a) d JOIN a ON a.building_id = d.building_id AND a.event_date <= d.event_date
  GROUP BY ALL
), e AS (
  SELECT *, CASE WHEN n > 1 THEN date_diff('day', first_date, last_date) / (n - 1) END AS gap, greatest(100 - CAST(total AS DOUBLE), 0) AS raw,
         (SELECT min(d.event_date) FROM days d WHERE d.building_id = st.building_id AND d.event_date > st.last_date AND d.total >= 100) AS damage_date
  FROM st WHERE total < 100
), x AS (
  SELECT *, CASE WHEN max_value <> 0 THEN round(raw / max_value * gap) END AS e_days, CASE WHEN min_value <> 0 THEN round(raw / min_value * gap) END AS l_days FROM e
), f AS (
  SELECT *,
         CASE WHEN e_days BETWEEN date_diff('day', last_date, DATE '0001-01-01') AND date_diff('day', last_date, DATE '9999-12-31') THEN CAST(last_date + CAST(e_days AS INTEGER) AS DATE) END AS earliest_date,
         CASE WHEN l_days BETWEEN date_diff('day', last_date, DATE '0001-01-01') AND date_diff('day', last_date, DATE '9999-12-31') THEN CAST(last_date + CAST(l_days AS INTEGER) AS DATE) END AS latest_date
  FROM x
)
SELECT building_id, month, earliest_date, latest_date, damage_date,
       CASE WHEN earliest_date IS NOT NULL AND latest_date IS NOT NULL AND damage_date IS NOT NULL
            THEN damage_date BETWEEN earliest_date AND latest_date END AS in_range
FROM f
