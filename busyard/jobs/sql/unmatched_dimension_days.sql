-- Per day, referenced points, lines and vehicles without a valid version that day.
WITH s AS (SELECT DISTINCT * FROM stop_visits),
refs AS (
  SELECT opd_date, 'point' AS kind, point_id AS id FROM s
  WHERE NOT EXISTS (SELECT 1 FROM network_points n WHERE n.point_id = s.point_id AND s.opd_date BETWEEN n.valid_from AND n.valid_until)
  UNION ALL
  SELECT opd_date, 'line', line_id FROM trips t
  WHERE NOT EXISTS (SELECT 1 FROM network_names n WHERE n.kind = 'line' AND n.object_id = t.line_id AND t.opd_date BETWEEN n.valid_from AND n.valid_until)
  UNION ALL
  SELECT opd_date, 'vehicle', vehicle_id FROM trips t
  WHERE NOT EXISTS (SELECT 1 FROM network_names n WHERE n.kind = 'vehicle' AND n.object_id = t.vehicle_id AND t.opd_date BETWEEN n.valid_from AND n.valid_until))
SELECT opd_date, kind, id, count(*) AS rows FROM refs GROUP BY opd_date, kind, id
