-- Trips whose pattern length differs from the sum of their logged stops' scheduled metres.
WITH s AS (SELECT opd_date, event_trip, count(*) AS stops, sum(nom_meters) AS stop_meters
           FROM (SELECT DISTINCT * FROM stop_visits) d GROUP BY opd_date, event_trip)
SELECT t.opd_date, t.event_no, t.nom_meter_pattern, s.stop_meters, s.stops, t.nom_meter_pattern - s.stop_meters AS difference
FROM trips t JOIN s ON s.opd_date = t.opd_date AND s.event_trip = t.event_no
WHERE t.nom_meter_pattern IS DISTINCT FROM s.stop_meters
