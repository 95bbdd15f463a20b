-- Departures logged under more than one operator badge.
WITH d AS (SELECT DISTINCT opd_date, event_no_trip, act_dep_time, employee_id FROM stop_operators WHERE employee_id IS NOT NULL)
SELECT opd_date, event_no_trip, act_dep_time, count(*) AS operators, list_sort(list(employee_id)) AS employee_ids
FROM d GROUP BY opd_date, event_no_trip, act_dep_time HAVING count(*) > 1
