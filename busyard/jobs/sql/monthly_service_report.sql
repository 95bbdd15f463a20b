-- Service per month and type; the peak is counted at every departure that starts a trip.
WITH stop AS (SELECT DISTINCT event_no, opd_date, event_trip, act_dep_time, psngr_in, load FROM stop_visits),
reading AS (SELECT opd_date, event_no, arg_max(meters, received_at) AS meters FROM stop_sensors GROUP BY ALL),
seg AS (
  SELECT opd_date, event_trip, meters, load, lead(meters) OVER (PARTITION BY opd_date, event_trip ORDER BY event_no) AS next_meters
  FROM stop JOIN reading USING (opd_date, event_no)),
odo AS (
  SELECT opd_date, event_trip, max(meters) - min(meters) AS span,
    sum(round(CAST(next_meters - meters AS DECIMAL(20,0)) * 0.00062137141096, 4) * load) AS passenger_miles
  FROM seg GROUP BY ALL),
run AS (
  SELECT opd_date, event_trip, min(act_dep_time) AS a, max(act_dep_time) AS b, sum(psngr_in) AS boardings FROM stop GROUP BY ALL),
veh AS (
  SELECT t.opd_date, t.event_no AS event_trip, t.vehicle_id, arg_max(n.short_name, n.valid_from) AS short_name
  FROM trips t JOIN network_names n ON n.kind = 'vehicle' AND n.object_id = t.vehicle_id AND t.opd_date BETWEEN n.valid_from AND n.valid_until
  WHERE t.trip_role = 'S' GROUP BY ALL),
typed AS (
  SELECT v.opd_date, v.event_trip, v.vehicle_id, arg_max(f.servicetype_ntd, f.effective_from) AS service_type
  FROM veh v LEFT JOIN fleet_register f ON f.vehicle = TRY_CAST(v.short_name AS BIGINT) AND f.effective_from <= v.opd_date
    AND (f.effective_to IS NULL OR v.opd_date <= f.effective_to)
  WHERE v.short_name NOT IN ('1001', '1002', '1003') GROUP BY ALL),
trip AS (
  SELECT CAST(date_trunc('month', opd_date) AS DATE) AS month, * FROM typed JOIN run USING (opd_date, event_trip) LEFT JOIN odo USING (opd_date, event_trip)),
peak AS (
  SELECT month, service_type, max(n) AS peak_vehicles FROM (
    SELECT x.month, x.service_type, x.opd_date, x.a, count(DISTINCT y.vehicle_id) AS n
    FROM trip x JOIN trip y ON y.opd_date = x.opd_date AND y.service_type IS NOT DISTINCT FROM x.service_type AND x.a BETWEEN y.a AND y.b
    GROUP BY ALL) GROUP BY ALL)
SELECT t.month, t.service_type, count(*) AS trips, sum(t.b - t.a) / 3600.0 AS vehicle_hours,
  coalesce(sum(t.span), 0) * 0.00062137141096 AS vehicle_miles, CAST(sum(t.boardings) AS BIGINT) AS boardings,
  coalesce(CAST(sum(t.passenger_miles) AS DOUBLE), 0) AS passenger_miles, any_value(p.peak_vehicles) AS peak_vehicles
FROM trip t JOIN peak p ON p.month = t.month AND p.service_type IS NOT DISTINCT FROM t.service_type
GROUP BY t.month, t.service_type
