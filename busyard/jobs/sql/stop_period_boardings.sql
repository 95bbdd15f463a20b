-- Visits, active days, boardings and alightings per stop point and time-of-day band.
WITH s AS (SELECT DISTINCT * FROM stop_visits),
j AS (
  SELECT s.point_id, CASE WHEN (nom_dep_time % 86400) BETWEEN 14400 AND 35999 THEN 'AM' WHEN (nom_dep_time % 86400) BETWEEN 36000 AND 53999 THEN 'MID' WHEN (nom_dep_time % 86400) BETWEEN 54000 AND 68399 THEN 'PM' WHEN (nom_dep_time % 86400) BETWEEN 68400 AND 86399 THEN 'EVE' WHEN (nom_dep_time % 86400) BETWEEN 0 AND 10800 THEN 'EVE' ELSE 'NA' END AS time_period, s.opd_date, s.psngr_in, s.psngr_out
  FROM s JOIN trips t ON t.opd_date = s.opd_date AND t.event_no = s.event_trip WHERE t.trip_role = 'S')
SELECT point_id, time_period, count(*) AS visits, count(DISTINCT opd_date) AS days, sum(psngr_in) AS boardings, sum(psngr_out) AS alightings
FROM j GROUP BY point_id, time_period
