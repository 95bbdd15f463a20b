-- Costed payroll blocks and their hours per employee and week from Sunday.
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
    OR (p.datetime_in IS NULL AND p.datetime_out BETWEEN CAST(c.d AS TIMESTAMP) + INTERVAL 8 HOUR AND CAST(c.d AS TIMESTAMP) + INTERVAL 32 HOUR)),
labor AS (
  SELECT o.work_date, o.emp_empl_no, l.lab_start_datetime AS s, l.lab_end_datetime AS e,
    CASE WHEN l.indirect_flag = 'Y' THEN left(m.dept_dept_code, 2) ELSE q.cpy_company_code END AS mode,
    CASE WHEN l.indirect_flag = 'Y' THEN right(m.dept_dept_code, 3)
         WHEN l.loc_work_order_loc = 'MAIN1' AND q.cpy_company_code = '99' THEN '247'
         WHEN l.loc_work_order_loc = 'MAIN1' AND q.cpy_company_code <> '99' THEN l.benchmark_task_code
         ELSE q.tax_tax_code END AS cost_center
  FROM owned o JOIN labor_entries l ON l.emp_empl_no = o.emp_empl_no AND l.lab_date BETWEEN o.shift_in AND o.shift_out
    AND l.lab_start_datetime >= CAST(o.work_date AS TIMESTAMP) AND l.lab_end_datetime >= CAST(o.work_date AS TIMESTAMP)
  LEFT JOIN equipment q ON q.eq_equip_no = l.eq_equip_no LEFT JOIN employees m ON m.emp_empl_no = l.emp_empl_no),
crossing AS (SELECT *, day(s) <> day(e) AND dayofweek(e) = 0 AS crosses, CAST(CAST(e AS DATE) AS TIMESTAMP) AS midnight FROM labor),
parts AS (
  SELECT work_date, emp_empl_no, s, CASE WHEN crosses THEN midnight ELSE e END AS e, mode, cost_center FROM crossing
  UNION
  SELECT work_date, emp_empl_no, midnight, e, mode, cost_center FROM crossing WHERE crosses),
bounds AS (
  SELECT o.work_date, o.emp_empl_no, min(shift_in) AS first_in, max(shift_out) AS last_out, left(any_value(m.dept_dept_code), 2) AS mode,
    right(any_value(m.dept_dept_code), 3) AS cost_center
  FROM owned o JOIN employees m ON m.emp_empl_no = o.emp_empl_no GROUP BY o.work_date, o.emp_empl_no),
blocks AS (
  SELECT * FROM parts
  UNION ALL
  SELECT work_date, emp_empl_no, first_in, (SELECT min(s) FROM parts p WHERE p.work_date = b.work_date AND p.emp_empl_no = b.emp_empl_no AND s >= first_in), mode, cost_center FROM bounds b
  UNION ALL
  SELECT work_date, emp_empl_no, (SELECT max(e) FROM parts p WHERE p.work_date = b.work_date AND p.emp_empl_no = b.emp_empl_no AND e <= last_out), last_out, mode, cost_center FROM bounds b),
trimmed AS (
  SELECT emp_empl_no, s, CASE WHEN e = lead(s) OVER (PARTITION BY work_date, emp_empl_no ORDER BY e, s, mode NULLS FIRST, cost_center NULLS FIRST)
    THEN e - INTERVAL 1 MINUTE ELSE e END AS e
  FROM blocks WHERE s <> e),
timed AS (SELECT emp_empl_no, date_trunc('second', s + INTERVAL 500 MILLISECOND) AS s, date_trunc('second', e + INTERVAL 500 MILLISECOND) AS e FROM trimmed)
SELECT emp_empl_no, CAST(s AS DATE) - CAST(dayofweek(s) AS INTEGER) AS week_start, count(*) AS blocks, sum(epoch(e) - epoch(s)) / 3600.0 AS hours
FROM timed GROUP BY ALL
