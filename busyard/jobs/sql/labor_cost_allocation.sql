-- Mode and cost center of every labor line.
WITH a AS (SELECT l.*,
    CASE WHEN l.indirect_flag = 'Y' THEN left(e.dept_dept_code, 2) ELSE q.cpy_company_code END AS mode,
    CASE WHEN l.indirect_flag = 'Y' THEN right(e.dept_dept_code, 3)
         WHEN l.loc_work_order_loc = 'MAIN1' AND q.cpy_company_code = '99' THEN '247'
         WHEN l.loc_work_order_loc = 'MAIN1' AND q.cpy_company_code <> '99' THEN l.benchmark_task_code
         ELSE q.tax_tax_code END AS cost_center
  FROM labor_entries l LEFT JOIN equipment q ON q.eq_equip_no = l.eq_equip_no LEFT JOIN employees e ON e.emp_empl_no = l.emp_empl_no)
SELECT emp_empl_no, lab_start_datetime, lab_end_datetime, mode, cost_center, 'Mode_' || coalesce(mode, '') AS mode_label FROM a
