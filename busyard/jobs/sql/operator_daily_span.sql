-- Trips, departures and first and last departure per operator and day.
WITH o AS (SELECT DISTINCT * FROM stop_operators WHERE employee_id IS NOT NULL)
SELECT opd_date, employee_id, count(DISTINCT event_no_trip) AS trips, count(DISTINCT (event_no_trip, act_dep_time)) AS departures,
  min(act_dep_time) AS first_departure, max(act_dep_time) AS last_departure
FROM o GROUP BY opd_date, employee_id
