-- Per project: stages, late stages (ended after the estimate) and their delay in days.
WITH s AS (
  SELECT building_id, project_code, stage_id, max(estimated_end) AS estimated_end, max(ended_on) AS ended_on
  FROM stages GROUP BY ALL
), d AS (
  SELECT *, CASE WHEN ended_on IS NOT NULL AND estimated_end IS NOT NULL AND date_diff('day', estimated_end, ended_on) > 0
                 THEN date_diff('day', estimated_end, ended_on) END AS delay
  FROM s
)
SELECT building_id, project_code, count(*) AS n_stages, count(delay) AS n_late,
       CAST(coalesce(sum(delay), 0) AS BIGINT) AS total_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY building_id, project_code
