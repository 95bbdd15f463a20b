-- Distance in feet between observed and planned stop positions, per point.
WITH s AS (SELECT DISTINCT * FROM stop_visits), r AS (SELECT * FROM stop_sensors QUALIFY row_number() OVER (PARTITION BY opd_date, event_no ORDER BY received_at DESC) = 1),
o AS (
  SELECT s.point_id,
    sqrt(((n.gps_latitude - r.gps_latitude) * 69.0480145683935 * 5280) * ((n.gps_latitude - r.gps_latitude) * 69.0480145683935 * 5280)
      + ((n.gps_longitude - r.gps_longitude) * 48.9928411637813 * 5280) * ((n.gps_longitude - r.gps_longitude) * 48.9928411637813 * 5280)) AS feet
  FROM s JOIN r ON r.opd_date = s.opd_date AND r.event_no = s.event_no
  JOIN network_points n ON n.point_id = s.point_id AND s.opd_date BETWEEN n.valid_from AND n.valid_until
  WHERE r.gps_latitude IS NOT NULL AND r.gps_longitude IS NOT NULL AND NOT (r.gps_latitude = 0 AND r.gps_longitude = 0))
SELECT point_id, count(*) AS observations, avg(feet) AS mean_offset_feet, max(feet) AS max_offset_feet
FROM o GROUP BY point_id
