-- Minutes of each payroll day's span not covered by matched labor, by elementary segments.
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
span AS (SELECT work_date, emp_empl_no, min(shift_in) AS lo, max(shift_out) AS hi FROM owned GROUP BY 1, 2),
m AS (SELECT DISTINCT o.work_date, o.emp_empl_no, l.lab_start_datetime AS s, l.lab_end_datetime AS e
      FROM owned o JOIN labor_entries l ON l.emp_empl_no = o.emp_empl_no AND l.lab_date BETWEEN o.shift_in AND o.shift_out
        AND l.lab_start_datetime >= CAST(o.work_date AS TIMESTAMP) AND l.lab_end_datetime >= CAST(o.work_date AS TIMESTAMP)),
c AS (SELECT m.work_date, m.emp_empl_no, greatest(m.s, sp.lo) AS cs, least(m.e, sp.hi) AS ce
      FROM m JOIN span sp USING (work_date, emp_empl_no) WHERE least(m.e, sp.hi) > greatest(m.s, sp.lo)),
pts AS (SELECT DISTINCT work_date, emp_empl_no, cs AS t FROM c UNION SELECT DISTINCT work_date, emp_empl_no, ce FROM c),
seg AS (SELECT work_date, emp_empl_no, t AS a, lead(t) OVER (PARTITION BY work_date, emp_empl_no ORDER BY t) AS b FROM pts),
cov AS (SELECT s.work_date, s.emp_empl_no, sum(epoch_us(s.b) - epoch_us(s.a)) AS covered FROM seg s
        WHERE s.b IS NOT NULL AND EXISTS (SELECT 1 FROM c WHERE c.work_date = s.work_date AND c.emp_empl_no = s.emp_empl_no AND c.cs <= s.a AND c.ce >= s.b)
        GROUP BY 1, 2)
SELECT sp.work_date, sp.emp_empl_no, (epoch_us(hi) - epoch_us(lo)) / 6e7 AS span_minutes,
  coalesce(covered, 0) / 6e7 AS covered_minutes, (epoch_us(hi) - epoch_us(lo)) / 6e7 - coalesce(covered, 0) / 6e7 AS unlabored_minutes
FROM span sp LEFT JOIN cov USING (work_date, emp_empl_no)
