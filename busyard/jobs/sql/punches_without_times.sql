-- Punch rows with neither clock-in nor clock-out, per employee.
SELECT emp_empl_no, count(*) AS punches_without_times FROM clock_punches
WHERE datetime_in IS NULL AND datetime_out IS NULL GROUP BY emp_empl_no
