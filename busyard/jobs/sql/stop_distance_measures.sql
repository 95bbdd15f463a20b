-- Pattern distance, running mileage and stop offset per joined stop row (every match is a row).
WITH j AS (
  SELECT s.opd_date, s.event_trip, s.event_no, e.employee_id, s.nom_meters, v.meters,
    v.gps_latitude AS obs_lat, v.gps_longitude AS obs_lon, n.gps_latitude AS plan_lat, n.gps_longitude AS plan_lon,
    t.nom_meter_pattern
  FROM stop_visits s
  JOIN stop_operators e ON e.opd_date = s.opd_date AND e.event_no_trip = s.event_trip AND e.act_dep_time = s.act_dep_time
  JOIN stop_sensors v ON v.opd_date = s.opd_date AND v.event_no = s.event_no
  JOIN network_points n ON n.point_id = s.point_id AND s.opd_date BETWEEN n.valid_from AND n.valid_until
  JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip)
SELECT opd_date, event_trip, event_no, employee_id,
  CAST(round(round(CAST(nom_meter_pattern - sum(nom_meters) OVER wd AS DECIMAL(20,0)) * 0.00062137141096, 4), 2) AS DOUBLE) AS pattern_distance,
  CAST(round(round(CAST(max(meters) OVER wa - min(meters) OVER wa AS DECIMAL(20,0)) * 0.00062137141096, 4), 2) AS DOUBLE) AS train_mileage,
  CAST(round(CAST(round(sqrt(((plan_lat - obs_lat) * 69.0480145683935 * 5280) * ((plan_lat - obs_lat) * 69.0480145683935 * 5280)
    + ((plan_lon - obs_lon) * 48.9928411637813 * 5280) * ((plan_lon - obs_lon) * 48.9928411637813 * 5280)), 6) AS DECIMAL(24,6)), 2) AS DOUBLE) AS location_distance
FROM j
WINDOW wd AS (PARTITION BY opd_date, event_trip ORDER BY event_no DESC),
       wa AS (PARTITION BY opd_date, event_trip ORDER BY event_no)
