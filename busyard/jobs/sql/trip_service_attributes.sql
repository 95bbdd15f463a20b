-- Trip-level extract columns for in-service trips, one row per valid line and vehicle version.
SELECT t.opd_date AS service_date, t.event_no AS trip_number, t.time_grp_id AS trip_id, t.block_name AS train,
  CAST(l.short_name AS BIGINT) AS route_number, CAST(v.short_name AS BIGINT) AS vehicle_number,
  t.direction AS directional,
  CAST(CASE WHEN t.direction IN ('EB', 'NB') THEN 0 WHEN t.direction IN ('WB', 'SB') THEN 1 END AS INTEGER) AS direction,
  CASE WHEN t.week_day_name = 'Saturday' THEN 'S' WHEN t.week_day_name = 'Sunday' THEN 'U'
       WHEN t.daytype_name = 'Sun / Hol' THEN 'X' WHEN t.day_of_week BETWEEN 1 AND 5 THEN 'W' END AS service_key,
  CASE WHEN (nom_dep_time % 86400) BETWEEN 14400 AND 35999 THEN 'AM' WHEN (nom_dep_time % 86400) BETWEEN 36000 AND 53999 THEN 'MID' WHEN (nom_dep_time % 86400) BETWEEN 54000 AND 68399 THEN 'PM' WHEN (nom_dep_time % 86400) BETWEEN 68400 AND 86399 THEN 'EVE' WHEN (nom_dep_time % 86400) BETWEEN 0 AND 10800 THEN 'EVE' ELSE 'NA' END AS time_period
FROM trips t
JOIN network_names l ON l.kind = 'line' AND l.object_id = t.line_id AND t.opd_date BETWEEN l.valid_from AND l.valid_until
JOIN network_names v ON v.kind = 'vehicle' AND v.object_id = t.vehicle_id AND t.opd_date BETWEEN v.valid_from AND v.valid_until
WHERE t.trip_role = 'S' AND v.short_name NOT IN ('1001', '1002', '1003')
