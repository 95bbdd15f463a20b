-- Daily labor hours and lines per mode label and cost center.
WITH d AS (SELECT DISTINCT * FROM labor_entries WHERE lab_end_datetime IS NOT NULL AND lab_end_datetime >= lab_start_datetime),
a AS (SELECT l.*,
    CASE WHEN l.indirect_flag = 'Y' THEN left(e.dept_dept_code, 2) ELSE q.cpy_company_code END AS mode,
    CASE WHEN l.indirect_flag = 'Y' THEN right(e.dept_dept_code, 3)
         WHEN l.loc_work_order_loc = 'MAIN1' AND q.cpy_company_code = '99' THEN '247'
         WHEN l.loc_work_order_loc = 'MAIN1' AND q.cpy_company_code <> '99' THEN l.benchmark_task_code
         ELSE q.tax_tax_code END AS cost_center
  FROM d l LEFT JOIN equipment q ON q.eq_equip_no = l.eq_equip_no LEFT JOIN employees e ON e.emp_empl_no = l.emp_empl_no)
SELECT CAST(lab_start_datetime AS DATE) AS day, 'Mode_' || coalesce(mode, '') AS mode_label, cost_center, count(*) AS lines,
  sum(epoch_us(lab_end_datetime) - epoch_us(lab_start_datetime)) / 3.6e9 AS hours
FROM a GROUP BY 1, 2, 3
