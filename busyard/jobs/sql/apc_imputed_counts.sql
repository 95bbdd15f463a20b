-- Retired counter-plausibility rule: impute counts of implausible trips from qualified stops of the route, point and day.
WITH s AS (SELECT DISTINCT sv.* FROM stop_visits sv JOIN trips t ON t.opd_date = sv.opd_date AND t.event_no = sv.event_trip WHERE t.trip_role = 'S'),
r AS (SELECT * FROM stop_sensors QUALIFY row_number() OVER (PARTITION BY opd_date, event_no ORDER BY received_at DESC) = 1),
pm AS (
  SELECT opd_date, event_trip, sum(p) AS pm FROM (
    SELECT s.opd_date, s.event_trip,
      round(CAST(lead(r.meters) OVER (PARTITION BY s.opd_date, s.event_trip ORDER BY s.event_no) - r.meters AS DECIMAL(20,0)) * 0.00062137141096, 4) * CAST(s.load AS DECIMAL(20,0)) AS p
    FROM s JOIN r ON r.opd_date = s.opd_date AND r.event_no = s.event_no) x
  GROUP BY opd_date, event_trip),
tot AS (SELECT opd_date, event_trip, sum(psngr_in) AS b, sum(psngr_out) AS a FROM s GROUP BY opd_date, event_trip),
q AS (
  SELECT tot.opd_date, tot.event_trip,
    CASE WHEN (pm.pm > 0 AND (tot.a > 0 OR tot.b > 0)) OR tot.b = 0 THEN 1 ELSE 0 END AS qualified
  FROM tot LEFT JOIN pm ON pm.opd_date = tot.opd_date AND pm.event_trip = tot.event_trip),
j AS (
  SELECT s.opd_date, l.short_name AS route, s.event_no, s.point_id, q.qualified, s.psngr_in, s.psngr_out
  FROM s JOIN q ON q.opd_date = s.opd_date AND q.event_trip = s.event_trip
  JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip
  JOIN network_names l ON l.kind = 'line' AND l.object_id = t.line_id AND s.opd_date BETWEEN l.valid_from AND l.valid_until)
SELECT opd_date, route, event_no, point_id, CAST(qualified AS INTEGER) AS qualified,
  CAST(CASE WHEN qualified = 1 THEN psngr_in WHEN sum(qualified) OVER g = 0 THEN 0
       ELSE round(CAST(sum(psngr_in * qualified) OVER g AS DECIMAL(20,0)) / CAST(sum(qualified) OVER g AS DECIMAL(20,0)), 0) END AS BIGINT) AS ons,
  CAST(CASE WHEN qualified = 1 THEN psngr_out WHEN sum(qualified) OVER g = 0 THEN 0
       ELSE round(CAST(sum(psngr_out * qualified) OVER g AS DECIMAL(20,0)) / CAST(sum(qualified) OVER g AS DECIMAL(20,0)), 0) END AS BIGINT) AS offs
FROM j WINDOW g AS (PARTITION BY opd_date, route, point_id)
