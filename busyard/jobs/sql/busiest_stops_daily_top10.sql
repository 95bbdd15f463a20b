-- The ten stop points with the most boardings on each service day.
WITH p AS (SELECT opd_date, point_id, sum(psngr_in) AS boardings FROM (SELECT DISTINCT * FROM stop_visits) s GROUP BY opd_date, point_id),
r AS (SELECT opd_date, CAST(row_number() OVER (PARTITION BY opd_date ORDER BY boardings DESC, point_id) AS INTEGER) AS rank, point_id, boardings FROM p)
SELECT * FROM r WHERE rank <= 10
