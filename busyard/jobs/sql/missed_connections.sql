-- Connections to the other lines' next scheduled bus within ten minutes, and those that left before the riders came.
WITH s AS (
  SELECT v.*, t.line_id, min(v.event_no) OVER w AS first_no, max(v.event_no) OVER w AS last_no
  FROM (SELECT DISTINCT ON (event_no) * FROM stop_visits) v JOIN trips t ON t.opd_date = v.opd_date AND t.event_no = v.event_trip AND t.trip_role = 'S'
  WINDOW w AS (PARTITION BY v.opd_date, v.event_trip)),
c AS (
  SELECT a.event_no, a.point_id, a.line_id AS from_line, b.line_id AS to_line, a.act_arr_time,
    arg_min(b.act_dep_time, (b.nom_arr_time, b.event_no)) AS left_at
  FROM s a JOIN s b ON a.point_id = b.point_id AND a.opd_date = b.opd_date AND a.line_id <> b.line_id
    AND b.nom_arr_time BETWEEN a.nom_arr_time AND a.nom_arr_time + 600
  WHERE a.event_no > a.first_no AND b.event_no < b.last_no
  GROUP BY ALL)
SELECT point_id, from_line, to_line, count(*) AS connections, count(*) FILTER (WHERE left_at < act_arr_time) AS missed,
  count(*) FILTER (WHERE left_at < act_arr_time) / count(*) AS missed_share
FROM c GROUP BY ALL
