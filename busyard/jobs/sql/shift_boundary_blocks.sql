-- First clock-in and last clock-out per employee and day with the home mode and cost center.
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
SELECT o.work_date, o.emp_empl_no, min(o.shift_in) AS first_in, max(o.shift_out) AS last_out,
  left(any_value(e.dept_dept_code), 2) AS mode, right(any_value(e.dept_dept_code), 3) AS cost_center
FROM owned o JOIN employees e ON e.emp_empl_no = o.emp_empl_no
GROUP BY o.work_date, o.emp_empl_no
