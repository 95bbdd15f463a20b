-- Daily events, boardings and alightings per stop point over distinct stop events.
SELECT opd_date, point_id, count(*) AS events, sum(psngr_in) AS boardings, sum(psngr_out) AS alightings
FROM (SELECT DISTINCT * FROM stop_visits) s GROUP BY opd_date, point_id
