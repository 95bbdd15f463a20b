-- Rows of each run date's stop extract: the service day five days before, every match of the joins counted once per value combination.
WITH j AS (
  SELECT s.*, v.gps_latitude AS obs_lat, v.gps_longitude AS obs_lon, coalesce(v.wheelchair_count, 0) AS lift,
    round(CAST(t.nom_meter_pattern - sum(s.nom_meters) OVER wd AS DECIMAL(20,0)) * 0.00062137141096, 4) AS pattern_distance,
    round(CAST(max(v.meters) OVER wa - min(v.meters) OVER wa AS DECIMAL(20,0)) * 0.00062137141096, 4) AS train_mileage,
    round(sqrt(((n.gps_latitude - v.gps_latitude) * 69.0480145683935 * 5280) * ((n.gps_latitude - v.gps_latitude) * 69.0480145683935 * 5280)
      + ((n.gps_longitude - v.gps_longitude) * 48.9928411637813 * 5280) * ((n.gps_longitude - v.gps_longitude) * 48.9928411637813 * 5280)), 6) AS location_distance,
    t.line_id, t.vehicle_id, t.trip_role, t.point_id_dep, t.point_id_end
  FROM stop_visits s
  JOIN stop_operators e ON e.opd_date = s.opd_date AND e.event_no_trip = s.event_trip AND e.act_dep_time = s.act_dep_time
  JOIN stop_sensors v ON v.opd_date = s.opd_date AND v.event_no = s.event_no
  JOIN network_points n ON n.point_id = s.point_id AND s.opd_date BETWEEN n.valid_from AND n.valid_until
  JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip
  WINDOW wd AS (PARTITION BY s.opd_date, s.event_trip ORDER BY s.event_no DESC),
         wa AS (PARTITION BY s.opd_date, s.event_trip ORDER BY s.event_no)),
rows1 AS (
  SELECT DISTINCT j.opd_date, event_trip, l.short_name AS route, b.short_name AS vehicle, point_id, nom_arr_time, act_arr_time, act_dep_time,
    act_dwelltime, psngr_in, psngr_out, load, obs_lat, obs_lon, lift, coalesce(point_action LIKE '%O%', false) AS door,
    point_code IS NULL AS unscheduled, CASE WHEN point_id = point_id_dep THEN 5 WHEN point_id = point_id_end THEN 6 WHEN point_role LIKE '%T%' THEN 4 ELSE 2 END AS status,
    pattern_distance, train_mileage, location_distance
  FROM j
  JOIN network_names l ON l.kind = 'line' AND l.object_id = line_id AND j.opd_date BETWEEN l.valid_from AND l.valid_until
  JOIN network_names b ON b.kind = 'vehicle' AND b.object_id = vehicle_id AND j.opd_date BETWEEN b.valid_from AND b.valid_until
  WHERE trip_role = 'S' AND b.short_name NOT IN ('1001', '1002', '1003')),
n AS (SELECT opd_date, count(*) AS rows FROM rows1 LEFT JOIN fleet_register r ON CAST(r.vehicle AS VARCHAR) = rows1.vehicle GROUP BY opd_date),
days AS (SELECT CAST(unnest(generate_series(min(opd_date), max(opd_date), INTERVAL 1 DAY)) AS DATE) AS d FROM stop_visits)
SELECT d + 5 AS run_date, d AS service_date, 'stop_extract_' || strftime(d + 5, '%Y-%m-%d') || '.csv' AS file_name, coalesce(rows, 0) AS rows
FROM days LEFT JOIN n ON opd_date = d
