-- Per service day, stop events with no sensor reading.
WITH e AS (SELECT DISTINCT opd_date, event_no FROM stop_visits),
m AS (SELECT opd_date, count(*) AS without_reading FROM e
      WHERE NOT EXISTS (SELECT 1 FROM stop_sensors r WHERE r.opd_date = e.opd_date AND r.event_no = e.event_no) GROUP BY opd_date),
n AS (SELECT opd_date, count(*) AS events FROM e GROUP BY opd_date)
SELECT n.opd_date, n.events, m.without_reading, m.without_reading / n.events AS share FROM n JOIN m USING (opd_date)
