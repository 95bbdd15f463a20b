-- Seated capacity of the vehicle in service per stop event, register dates ignored.
WITH s AS (SELECT DISTINCT * FROM stop_visits),
b AS (
  SELECT s.opd_date, s.event_no, CAST(v.short_name AS BIGINT) AS vehicle_number
  FROM s JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip
  JOIN network_names v ON v.kind = 'vehicle' AND v.object_id = t.vehicle_id AND s.opd_date BETWEEN v.valid_from AND v.valid_until)
SELECT b.opd_date, b.event_no, b.vehicle_number, f.seated_capacity
FROM b LEFT JOIN fleet_register f ON f.vehicle = b.vehicle_number
