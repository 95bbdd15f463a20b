-- Monthly wheelchair lift uses per line.
WITH s AS (SELECT DISTINCT * FROM stop_visits), r AS (SELECT * FROM stop_sensors QUALIFY row_number() OVER (PARTITION BY opd_date, event_no ORDER BY received_at DESC) = 1),
j AS (
  SELECT CAST(date_trunc('month', s.opd_date) AS DATE) AS month, t.line_id, coalesce(r.wheelchair_count, 0) AS lift
  FROM s JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip
  LEFT JOIN r ON r.opd_date = s.opd_date AND r.event_no = s.event_no)
SELECT month, line_id, sum(lift) AS lift_uses, count(*) FILTER (WHERE lift > 0) AS stops_with_lift FROM j GROUP BY month, line_id
