-- Labor lines no punch of the same employee covers, and open labor lines.
WITH p AS (SELECT emp_empl_no, coalesce(datetime_in, datetime_out - INTERVAL 8 HOUR) AS si,
                  coalesce(datetime_out, datetime_in + INTERVAL 8 HOUR) AS so
           FROM clock_punches WHERE datetime_in IS NOT NULL OR datetime_out IS NOT NULL)
SELECT emp_empl_no, lab_date, lab_start_datetime, lab_end_datetime, task_task_code, 'no_shift' AS reason
FROM labor_entries l
WHERE lab_end_datetime IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.emp_empl_no = l.emp_empl_no AND l.lab_date BETWEEN p.si AND p.so)
UNION ALL
SELECT emp_empl_no, lab_date, lab_start_datetime, lab_end_datetime, task_task_code, 'open' FROM labor_entries WHERE lab_end_datetime IS NULL
