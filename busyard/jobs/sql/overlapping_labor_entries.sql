-- Pairs of one employee's labor lines whose intervals overlap.
WITH d AS (SELECT DISTINCT * FROM labor_entries WHERE lab_start_datetime IS NOT NULL AND lab_end_datetime IS NOT NULL),
n AS (SELECT *, row_number() OVER (ORDER BY lab_start_datetime, lab_end_datetime, lab_date, indirect_flag, loc_work_order_loc,
        eq_equip_no, task_task_code, benchmark_task_code) AS id FROM d),
p AS (SELECT a.emp_empl_no, a.lab_start_datetime AS s1, a.lab_end_datetime AS e1, b.lab_start_datetime AS s2, b.lab_end_datetime AS e2
      FROM n a JOIN n b ON a.emp_empl_no = b.emp_empl_no AND a.id < b.id
        AND a.lab_start_datetime < b.lab_end_datetime AND b.lab_start_datetime < a.lab_end_datetime)
SELECT emp_empl_no,
  CASE WHEN (s1, e1) <= (s2, e2) THEN s1 ELSE s2 END AS first_start, CASE WHEN (s1, e1) <= (s2, e2) THEN e1 ELSE e2 END AS first_end,
  CASE WHEN (s1, e1) <= (s2, e2) THEN s2 ELSE s1 END AS second_start, CASE WHEN (s1, e1) <= (s2, e2) THEN e2 ELSE e1 END AS second_end,
  CAST(floor((epoch_us(least(e1, e2)) - epoch_us(greatest(s1, s2))) / 1e6) AS BIGINT) AS overlap_seconds
FROM p
