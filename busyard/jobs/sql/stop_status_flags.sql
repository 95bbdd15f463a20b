-- Door, lift, data-source and schedule-status codes per stop event of an existing trip.
WITH s AS (SELECT DISTINCT * FROM stop_visits), r AS (SELECT * FROM stop_sensors QUALIFY row_number() OVER (PARTITION BY opd_date, event_no ORDER BY received_at DESC) = 1)
SELECT s.opd_date, s.event_no,
  CAST(CASE WHEN s.point_action LIKE '%O%' THEN 1 ELSE 0 END AS BIGINT) AS door,
  CAST(coalesce(r.wheelchair_count, 0) AS BIGINT) AS lift,
  CAST(CASE WHEN s.point_code IS NULL THEN 1 ELSE 2 END AS BIGINT) AS data_source,
  CAST(CASE WHEN t.trip_role <> 'S' THEN 0 WHEN s.point_id = t.point_id_dep THEN 5 WHEN s.point_id = t.point_id_end THEN 6
       WHEN s.point_role LIKE '%T%' THEN 4 ELSE 2 END AS BIGINT) AS schedule_status
FROM s JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip
LEFT JOIN r ON r.opd_date = s.opd_date AND r.event_no = s.event_no
