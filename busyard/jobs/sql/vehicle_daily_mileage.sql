-- Odometer miles per vehicle and day, total and in passenger service.
WITH s AS (SELECT DISTINCT * FROM stop_visits), r AS (SELECT * FROM stop_sensors QUALIFY row_number() OVER (PARTITION BY opd_date, event_no ORDER BY received_at DESC) = 1),
spans AS (
  SELECT s.opd_date, s.event_trip, max(r.meters) - min(r.meters) AS span
  FROM s JOIN r ON r.opd_date = s.opd_date AND r.event_no = s.event_no
  GROUP BY s.opd_date, s.event_trip)
SELECT t.opd_date, t.vehicle_id, count(*) AS trips,
  CAST(round(CAST(sum(span) AS DECIMAL(20,0)) * 0.00062137141096, 2) AS DOUBLE) AS miles,
  CAST(round(CAST(coalesce(sum(CASE WHEN t.trip_role = 'S' THEN span END), 0) AS DECIMAL(20,0)) * 0.00062137141096, 2) AS DOUBLE) AS service_miles
FROM trips t JOIN spans p ON p.opd_date = t.opd_date AND p.event_trip = t.event_no
GROUP BY t.opd_date, t.vehicle_id
