-- Per trip: the sum over stops of miles to the next logged stop times load.
WITH s AS (SELECT DISTINCT * FROM stop_visits), r AS (SELECT * FROM stop_sensors QUALIFY row_number() OVER (PARTITION BY opd_date, event_no ORDER BY received_at DESC) = 1),
j AS (
  SELECT s.opd_date, s.event_trip,
    round(CAST(lead(r.meters) OVER (PARTITION BY s.opd_date, s.event_trip ORDER BY s.event_no) - r.meters AS DECIMAL(20,0)) * 0.00062137141096, 4)
      * CAST(s.load AS DECIMAL(20,0)) AS pm
  FROM s JOIN r ON r.opd_date = s.opd_date AND r.event_no = s.event_no)
SELECT opd_date, event_trip, CAST(sum(pm) AS DOUBLE) AS passenger_miles FROM j GROUP BY opd_date, event_trip
