-- Early, on-time and late timing-point arrivals per line and day.
WITH s AS (SELECT DISTINCT * FROM stop_visits),
o AS (
  SELECT s.opd_date, t.line_id, s.act_arr_time - s.nom_arr_time AS dev
  FROM s JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip
  WHERE t.trip_role = 'S' AND s.nom_arr_time IS NOT NULL AND s.point_role LIKE '%T%'),
c AS (
  SELECT opd_date, line_id, count(*) AS observed, count(*) FILTER (WHERE dev < -60) AS early,
    count(*) FILTER (WHERE dev BETWEEN -60 AND 300) AS on_time, count(*) FILTER (WHERE dev > 300) AS late
  FROM o GROUP BY opd_date, line_id)
SELECT opd_date, line_id, observed, early, on_time, late, on_time / observed AS on_time_share FROM c
