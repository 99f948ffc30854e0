-- Foremen's experience in calendar years as of today, and half of it rounded as labourer capacity.
SELECT DISTINCT worker_id, max_annual_hours, day_off, hourly_wage,
       CAST(year(current_date) - year(hired_on) AS INTEGER) AS experience_years,
       CAST(round((year(current_date) - year(hired_on)) / 2) AS INTEGER) AS max_labourers
FROM workers WHERE role = 'foreman'
