-- Daily boardings, alightings and operated service trips per route number.
WITH s AS (SELECT DISTINCT * FROM stop_visits),
j AS (
  SELECT s.opd_date, l.short_name AS route, s.event_trip, s.psngr_in, s.psngr_out
  FROM s JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip
  JOIN network_names l ON l.kind = 'line' AND l.object_id = t.line_id AND s.opd_date BETWEEN l.valid_from AND l.valid_until
  WHERE t.trip_role = 'S')
SELECT opd_date, route, count(DISTINCT event_trip) AS trips, sum(psngr_in) AS boardings, sum(psngr_out) AS alightings
FROM j GROUP BY opd_date, route
