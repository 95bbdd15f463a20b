-- Every punch time rounded to whole seconds and printed in ISO 8601 with the Pacific offset.
WITH w AS (
  SELECT DISTINCT emp_empl_no, wall_time FROM (
    SELECT emp_empl_no, datetime_in AS wall_time FROM clock_punches
    UNION ALL SELECT emp_empl_no, datetime_out FROM clock_punches) x
  WHERE wall_time IS NOT NULL),
r AS (SELECT emp_empl_no, wall_time, date_trunc('second', wall_time + INTERVAL 500 MILLISECOND) AS t FROM w),
o AS (SELECT *, CAST((epoch(t) - epoch(timezone('UTC', timezone('America/Los_Angeles', t)))) / 60 AS BIGINT) AS m FROM r)
SELECT emp_empl_no, wall_time,
  strftime(t, '%Y-%m-%dT%H:%M:%S') || CASE WHEN m < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(m) // 60 AS VARCHAR), 2, '0')
    || ':' || lpad(CAST(abs(m) % 60 AS VARCHAR), 2, '0') AS iso_local
FROM o
