-- Each payroll day's shifts with the labor lines recorded inside them.
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(CAST(coalesce(datetime_in, datetime_out) AS DATE)) - 2,
                                     max(CAST(coalesce(datetime_in, datetime_out) AS DATE)) + 2, INTERVAL 1 DAY)) AS DATE) AS d
  FROM clock_punches),
owned AS (
  SELECT c.d AS work_date, p.emp_empl_no, p.datetime_in, p.datetime_out,
    coalesce(p.datetime_in, p.datetime_out - INTERVAL 8 HOUR) AS shift_in,
    coalesce(p.datetime_out, p.datetime_in + INTERVAL 8 HOUR) AS shift_out
  FROM cal c JOIN clock_punches p
    ON (p.datetime_in BETWEEN CAST(c.d AS TIMESTAMP) AND CAST(c.d AS TIMESTAMP) + INTERVAL 1 DAY)
    OR (p.datetime_in IS NULL AND p.datetime_out BETWEEN CAST(c.d AS TIMESTAMP) + INTERVAL 8 HOUR AND CAST(c.d AS TIMESTAMP) + INTERVAL 32 HOUR))
SELECT o.work_date, o.emp_empl_no, o.shift_in, o.shift_out, l.lab_start_datetime, l.lab_end_datetime
FROM owned o JOIN labor_entries l ON l.emp_empl_no = o.emp_empl_no
  AND l.lab_date BETWEEN o.shift_in AND o.shift_out
  AND l.lab_start_datetime >= CAST(o.work_date AS TIMESTAMP) AND l.lab_end_datetime >= CAST(o.work_date AS TIMESTAMP)
