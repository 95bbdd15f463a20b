-- Per service day: stop readings first received after the settling cut-off, and readings revised after it.
WITH e AS (
  SELECT opd_date, event_no, min(received_at) AS first, max(received_at) AS last,
    CAST(opd_date + INTERVAL 5 DAY AS TIMESTAMP) + INTERVAL '6 hours 8 minutes' AS cutoff
  FROM stop_sensors GROUP BY opd_date, event_no),
c AS (
  SELECT opd_date, count(*) AS events, count(*) FILTER (WHERE first > cutoff) AS late,
    count(*) FILTER (WHERE first <= cutoff AND last > cutoff) AS revised
  FROM e GROUP BY opd_date)
SELECT opd_date, events, late, revised, late / events AS late_share FROM c
