-- Stop times of operated service trips; each time is at least the latest one before it on the trip.
WITH s AS (
  SELECT DISTINCT v.event_no, v.event_trip, v.opd_date, v.point_id, v.act_arr_time, v.act_dep_time
  FROM stop_visits v SEMI JOIN trips t ON t.opd_date = v.opd_date AND t.event_no = v.event_trip AND t.trip_role = 'S'
  WHERE v.point_id IN (SELECT point_id FROM network_points)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY opd_date, event_trip ORDER BY event_no) AS seq, count(*) OVER (PARTITION BY opd_date, event_trip) AS stops FROM s),
times AS (
  SELECT opd_date, event_trip, 2 * seq AS nth, act_arr_time AS t FROM numbered UNION ALL
  SELECT opd_date, event_trip, 2 * seq + 1, act_dep_time FROM numbered),
raised AS (
  SELECT opd_date, event_trip, nth, greatest(max(t) OVER (PARTITION BY opd_date, event_trip ORDER BY nth), 0) AS t FROM times),
clock AS (SELECT *, printf('%02d:%02d:%02d', t // 3600, t % 3600 // 60, t % 60) AS hms FROM raised)
SELECT CAST(n.event_trip AS VARCHAR) AS trip_id, a.hms AS arrival_time, d.hms AS departure_time, CAST(n.point_id AS VARCHAR) AS stop_id, CAST(n.seq AS INTEGER) AS stop_sequence
FROM numbered n JOIN clock a ON a.opd_date = n.opd_date AND a.event_trip = n.event_trip AND a.nth = 2 * n.seq
JOIN clock d ON d.opd_date = n.opd_date AND d.event_trip = n.event_trip AND d.nth = 2 * n.seq + 1
WHERE n.stops > 1
