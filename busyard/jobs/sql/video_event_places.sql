-- The trip, line and last stop of each video event's bus at that moment.
WITH e AS (
  SELECT event_log_id, site_name, event_label, to_timestamp(event_start) AT TIME ZONE 'America/Los_Angeles' AS local_time
  FROM (SELECT DISTINCT ON (event_log_id) * FROM video_event_log ORDER BY fetched_at DESC)),
stops AS (
  SELECT DISTINCT event_no, event_trip, opd_date, point_id, opd_date + to_seconds(act_arr_time) AS arrived, opd_date + to_seconds(act_dep_time) AS departed
  FROM stop_visits),
runs AS (
  SELECT t.event_no AS event_trip, t.opd_date, t.line_id, t.vehicle_id, min(arrived) AS started, max(departed) AS ended
  FROM trips t JOIN stops s ON s.opd_date = t.opd_date AND s.event_trip = t.event_no GROUP BY ALL),
placed AS (
  SELECT DISTINCT ON (e.event_log_id) e.event_log_id, r.event_trip, r.line_id, s.point_id, s.arrived
  FROM e JOIN network_names n ON n.kind = 'vehicle' AND n.short_name = e.site_name
  JOIN runs r ON r.vehicle_id = n.object_id AND r.opd_date BETWEEN n.valid_from AND n.valid_until AND e.local_time BETWEEN r.started AND r.ended
  JOIN stops s ON s.opd_date = r.opd_date AND s.event_trip = r.event_trip AND s.arrived <= e.local_time
  ORDER BY r.started DESC, r.event_trip DESC, s.arrived DESC, s.event_no DESC)
SELECT event_log_id, event_label, local_time, event_trip, line_id, point_id, date_diff('second', arrived, local_time) AS seconds_since
FROM e LEFT JOIN placed USING (event_log_id)
