-- Closed labor split at Sunday midnight (distinct parts).
WITH c AS (SELECT emp_empl_no, lab_start_datetime AS s, lab_end_datetime AS e, task_task_code FROM labor_entries
           WHERE lab_start_datetime IS NOT NULL AND lab_end_datetime IS NOT NULL),
x AS (SELECT *, day(s) <> day(e) AND dayofweek(e) = 0 AS crosses, CAST(CAST(e AS DATE) AS TIMESTAMP) AS m FROM c)
SELECT DISTINCT emp_empl_no, s AS block_start, e AS block_end, task_task_code FROM x WHERE NOT crosses
UNION
SELECT emp_empl_no, s, m, task_task_code FROM x WHERE crosses
UNION
SELECT emp_empl_no, m, e, task_task_code FROM x WHERE crosses
