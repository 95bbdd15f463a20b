-- Trips with stops whose latest reading differs from the one known when the extract ran.
WITH stops AS (
  SELECT DISTINCT s.opd_date, s.event_trip, s.event_no
  FROM stop_visits s
  JOIN stop_operators e ON e.opd_date = s.opd_date AND e.event_no_trip = s.event_trip AND e.act_dep_time = s.act_dep_time
  JOIN network_points n ON n.point_id = s.point_id AND s.opd_date BETWEEN n.valid_from AND n.valid_until
  JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip AND t.trip_role = 'S'
  JOIN network_names l ON l.kind = 'line' AND l.object_id = t.line_id AND s.opd_date BETWEEN l.valid_from AND l.valid_until
  JOIN network_names b ON b.kind = 'vehicle' AND b.object_id = t.vehicle_id AND s.opd_date BETWEEN b.valid_from AND b.valid_until
    AND b.short_name NOT IN ('1001', '1002', '1003')),
r AS (SELECT *, received_at <= opd_date + INTERVAL 5 DAY + INTERVAL '6 hours 8 minutes' AS in_time FROM stop_sensors),
pub AS (SELECT DISTINCT ON (opd_date, event_no) * FROM r WHERE in_time ORDER BY received_at DESC),
cur AS (SELECT DISTINCT ON (opd_date, event_no) * FROM r ORDER BY received_at DESC)
SELECT opd_date, event_trip, count(*) FILTER (WHERE pub.event_no IS NULL) AS added,
  count(*) FILTER (WHERE pub.event_no IS NOT NULL AND (pub.meters IS DISTINCT FROM cur.meters OR pub.gps_latitude IS DISTINCT FROM cur.gps_latitude
    OR pub.gps_longitude IS DISTINCT FROM cur.gps_longitude OR coalesce(pub.wheelchair_count, 0) <> coalesce(cur.wheelchair_count, 0))) AS changed,
  CAST((max(pub.meters) - min(pub.meters)) * 0.00062137141096 AS DOUBLE) AS published_miles,
  CAST((max(cur.meters) - min(cur.meters)) * 0.00062137141096 AS DOUBLE) AS current_miles
FROM stops JOIN cur USING (opd_date, event_no) LEFT JOIN pub USING (opd_date, event_no)
GROUP BY ALL HAVING added + changed > 0
