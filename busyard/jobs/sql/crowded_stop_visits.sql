-- Stop departures whose estimated load exceeds the seated capacity in force that day.
WITH s AS (SELECT DISTINCT * FROM stop_visits),
b AS (
  SELECT s.opd_date, s.event_no, s.load, CAST(v.short_name AS BIGINT) AS vehicle_number
  FROM s JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip
  JOIN network_names v ON v.kind = 'vehicle' AND v.object_id = t.vehicle_id AND s.opd_date BETWEEN v.valid_from AND v.valid_until)
SELECT b.opd_date, b.event_no, b.vehicle_number, b.load, f.seated_capacity
FROM b JOIN fleet_register f ON f.vehicle = b.vehicle_number AND f.effective_from <= b.opd_date
  AND (f.effective_to IS NULL OR b.opd_date <= f.effective_to)
WHERE b.load > f.seated_capacity
