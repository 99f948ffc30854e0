-- Team sizes per leader and year against half the leader's years of experience.
WITH s AS (
  SELECT DISTINCT building_id, project_code, stage_id, job_id, worker_id, CAST(year(shift_date) AS INT) AS year FROM work_shifts
), staff AS (
  SELECT worker_id, role, min(hired_on) AS hired_on FROM workers GROUP BY ALL
), team AS (
  SELECT DISTINCT p.manager_id AS worker_id, 'manager' AS role, s.year, s.worker_id AS member
  FROM projects p JOIN s USING (building_id, project_code) JOIN staff f ON f.worker_id = s.worker_id AND f.role = 'foreman'
  UNION
  SELECT DISTINCT a.worker_id, 'foreman', a.year, b.worker_id
  FROM s a JOIN s b USING (building_id, project_code, stage_id, job_id, year) JOIN staff l ON l.worker_id = b.worker_id AND l.role = 'labourer'
), sized AS (
  SELECT worker_id, role, year, count(DISTINCT member) AS team_size FROM team WHERE member <> worker_id GROUP BY ALL
)
SELECT worker_id, role, year, team_size, CAST(round((year - year(hired_on)) / 2) AS INT) AS max_team,
       team_size > CAST(round((year - year(hired_on)) / 2) AS INT) AS over_limit
FROM sized JOIN staff USING (worker_id, role)
