-- Seconds since the previous departure of the same line and direction at the same point that day.
WITH s AS (SELECT DISTINCT * FROM stop_visits)
SELECT s.opd_date, t.line_id, t.direction, s.point_id, s.event_no, s.act_dep_time,
  s.act_dep_time - lag(s.act_dep_time) OVER (PARTITION BY s.opd_date, t.line_id, t.direction, s.point_id ORDER BY s.act_dep_time, s.event_no) AS headway
FROM s JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip
WHERE t.trip_role = 'S'
