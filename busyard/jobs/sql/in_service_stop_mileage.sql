-- Running trip mileage, boardings and time band of every logged stop of in-service trips.
WITH s AS (SELECT DISTINCT * FROM stop_visits),
r AS (SELECT * FROM stop_sensors QUALIFY row_number() OVER (PARTITION BY opd_date, event_no ORDER BY received_at DESC) = 1),
t AS (
  SELECT * FROM trips tr
  WHERE trip_role = 'S' AND EXISTS (
    SELECT 1 FROM network_names n
    WHERE n.kind = 'vehicle' AND n.object_id = tr.vehicle_id
      AND tr.opd_date BETWEEN n.valid_from AND n.valid_until
      AND n.short_name NOT IN ('1001', '1002', '1003'))),
j AS (
  SELECT s.opd_date, s.event_trip, s.event_no, s.point_id, s.psngr_in, r.meters, t.nom_dep_time
  FROM s JOIN r ON r.opd_date = s.opd_date AND r.event_no = s.event_no
  JOIN t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip)
SELECT opd_date, event_trip, event_no, point_id, psngr_in,
  CAST(round(round(CAST(max(meters) OVER w - min(meters) OVER w AS DECIMAL(20,0)) * 0.00062137141096, 4), 2) AS DOUBLE) AS train_mileage,
  CASE WHEN (nom_dep_time % 86400) BETWEEN 14400 AND 35999 THEN 'AM' WHEN (nom_dep_time % 86400) BETWEEN 36000 AND 53999 THEN 'MID' WHEN (nom_dep_time % 86400) BETWEEN 54000 AND 68399 THEN 'PM' WHEN (nom_dep_time % 86400) BETWEEN 68400 AND 86399 THEN 'EVE' WHEN (nom_dep_time % 86400) BETWEEN 0 AND 10800 THEN 'EVE' ELSE 'NA' END AS time_period
FROM j
WINDOW w AS (PARTITION BY opd_date, event_trip ORDER BY event_no)
