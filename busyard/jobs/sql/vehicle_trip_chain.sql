-- Each vehicle's trips of a day in order with the layover before each.
WITH spans AS (
  SELECT opd_date, event_trip, min(act_dep_time) AS first_departure, max(act_arr_time) AS last_arrival
  FROM stop_visits GROUP BY opd_date, event_trip),
j AS (SELECT t.opd_date, t.vehicle_id, t.event_no, t.nom_dep_time, s.first_departure, s.last_arrival
      FROM trips t JOIN spans s ON s.opd_date = t.opd_date AND s.event_trip = t.event_no)
SELECT opd_date, vehicle_id, event_no,
  CAST(row_number() OVER w AS INTEGER) AS seq, first_departure, last_arrival,
  first_departure - lag(last_arrival) OVER w AS layover
FROM j WINDOW w AS (PARTITION BY opd_date, vehicle_id ORDER BY nom_dep_time, event_no)
