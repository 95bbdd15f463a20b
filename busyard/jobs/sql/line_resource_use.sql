-- Each vehicle's fuel and labor divided among its lines by miles; vehicles without miles go to a NULL line.
WITH tickets AS (
WITH lines1 AS (SELECT * FROM fuel_ticket_lines x WHERE landed_at = (SELECT min(landed_at) FROM fuel_ticket_lines y WHERE y.file_name = x.file_name)),
h AS (SELECT file_name, landed_at, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN f LIKE '"%' AND f LIKE '%"' AND length(f) >= 2 THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS header FROM lines1 WHERE line_no = 2),
b AS (SELECT file_name, landed_at, line_no, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN f LIKE '"%' AND f LIKE '%"' AND length(f) >= 2 THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields FROM lines1 WHERE line_no > 2 AND trim(line) <> ''),
r0 AS (SELECT b.*, h.header, coalesce(h.header IS NOT NULL AND len(b.fields) = len(h.header), false) AS ok
       FROM b LEFT JOIN h USING (file_name, landed_at)),
r AS (SELECT file_name, landed_at, line_no, ok,
  nullif(CASE WHEN ok AND coalesce(list_position(header, 'RIH'), 0) > 0 THEN fields[list_position(header, 'RIH')] END, '') AS rih_text, nullif(CASE WHEN ok AND coalesce(list_position(header, 'Vehicle Number'), 0) > 0 THEN fields[list_position(header, 'Vehicle Number')] END, '') AS vehicle_text, nullif(CASE WHEN ok AND coalesce(list_position(header, 'Odometer'), 0) > 0 THEN fields[list_position(header, 'Odometer')] END, '') AS odometer_text,
  nullif(CASE WHEN ok AND coalesce(list_position(header, 'Total Fuel'), 0) > 0 THEN fields[list_position(header, 'Total Fuel')] END, '') AS fuel_text, nullif(CASE WHEN ok AND coalesce(list_position(header, 'Date'), 0) > 0 THEN fields[list_position(header, 'Date')] END, '') AS date_text FROM r0),
q AS (SELECT *, (NOT ok OR (rih_text IS NOT NULL AND NOT regexp_full_match(rih_text, '-?[0-9]+'))
    OR (vehicle_text IS NOT NULL AND NOT regexp_full_match(vehicle_text, '-?[0-9]+'))
    OR (odometer_text IS NOT NULL AND NOT regexp_full_match(odometer_text, '-?[0-9]+'))
    OR (fuel_text IS NOT NULL AND NOT regexp_full_match(fuel_text, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS malformed,
  try_strptime(replace(date_text, ' 0:', ' 12:'), '%m/%d/%Y %I:%M %p') AS pump_time FROM r),
k AS (SELECT file_name, line_no, CAST(rih_text AS INTEGER) AS rih, CAST(vehicle_text AS BIGINT) AS veh, CAST(odometer_text AS BIGINT) AS odo,
        CAST(fuel_text AS DOUBLE) AS fuel, pump_time
      FROM q WHERE NOT malformed AND pump_time IS NOT NULL
        AND NOT coalesce(CAST(fuel_text AS DOUBLE) = 0, false) AND NOT coalesce(CAST(vehicle_text AS BIGINT) = 0, false)),
ev AS (SELECT DISTINCT eq_equip_no FROM equipment WHERE fuel_type = 'E'),
mv AS (SELECT eq_equip_no, last_meter_1_reading FROM equipment WHERE class_class_meter = 'MILES' AND asset_type = 'ASSET'),
c AS (
  SELECT k.file_name, k.line_no, k.rih,
    CASE WHEN k.veh = 9999 THEN (CASE WHEN k.rih = 103 THEN '3' ELSE '2' END) ELSE CAST(k.veh AS VARCHAR) END AS vehicle_number,
    CASE WHEN k.veh = 9999 THEN NULL WHEN ev.eq_equip_no IS NOT NULL THEN mv.last_meter_1_reading ELSE k.odo END AS odometer,
    CASE WHEN k.rih = 103 THEN '7' ELSE '5' END AS tank, k.fuel, k.pump_time
  FROM k LEFT JOIN ev ON ev.eq_equip_no = CAST(k.veh AS VARCHAR) LEFT JOIN mv ON mv.eq_equip_no = CAST(k.veh AS VARCHAR))
SELECT file_name, line_no, '[i]' AS op, 'test' AS key, coalesce(vehicle_number, '') AS vehicle_number,
  coalesce(CAST(odometer AS VARCHAR), '') AS odometer, tank, coalesce(CAST(fuel AS VARCHAR), '') AS total_fuel,
  strftime(pump_time, '%Y-%m-%d %H:%M:%S') AS date
FROM c
),
reading AS (SELECT opd_date, event_no, arg_max(meters, received_at) AS meters FROM stop_sensors GROUP BY ALL),
span AS (
  SELECT v.opd_date, v.event_trip, max(meters) - min(meters) AS meters, sum(psngr_in) AS boardings
  FROM (SELECT DISTINCT ON (event_no) * FROM stop_visits) v LEFT JOIN reading USING (opd_date, event_no) GROUP BY ALL HAVING max(meters) IS NOT NULL),
used AS (
  SELECT date_trunc('month', t.opd_date) AS month, t.line_id, meters * 0.00062137141096 AS miles, boardings,
    (SELECT arg_max(short_name, valid_from) FROM network_names n WHERE kind = 'vehicle' AND object_id = t.vehicle_id AND t.opd_date BETWEEN valid_from AND valid_until) AS vehicle_number
  FROM trips t JOIN span s ON s.opd_date = t.opd_date AND s.event_trip = t.event_no),
parts AS (
  SELECT month, vehicle_number, miles, 0.0 AS gallons, 0.0 AS labor_hours FROM used WHERE vehicle_number IS NOT NULL
  UNION ALL
  SELECT date_trunc('month', CAST(date AS TIMESTAMP)), vehicle_number, 0, coalesce(CAST(nullif(total_fuel, '') AS DOUBLE), 0), 0 FROM tickets
  UNION ALL
  SELECT date_trunc('month', lab_start_datetime), eq_equip_no, 0, 0, epoch(lab_end_datetime - lab_start_datetime) / 3600
  FROM (SELECT DISTINCT * FROM labor_entries) WHERE lab_end_datetime >= lab_start_datetime),
card AS (
  SELECT CAST(month AS DATE) AS month, vehicle_number, CAST(sum(miles) AS DOUBLE) AS miles, CAST(sum(gallons) AS DOUBLE) AS gallons, CAST(sum(labor_hours) AS DOUBLE) AS labor_hours
  FROM parts WHERE vehicle_number IN (SELECT short_name FROM network_names WHERE kind = 'vehicle') GROUP BY ALL),
line AS (SELECT CAST(month AS DATE) AS month, vehicle_number, line_id, CAST(sum(miles) AS DOUBLE) AS miles, sum(boardings) AS boardings FROM used GROUP BY ALL),
shares AS (
  SELECT month, line_id, line.miles, CASE WHEN card.miles <> 0 THEN gallons * line.miles / card.miles ELSE 0 END AS gallons,
    CASE WHEN card.miles <> 0 THEN labor_hours * line.miles / card.miles ELSE 0 END AS labor_hours, boardings
  FROM line JOIN card USING (month, vehicle_number)
  UNION ALL
  SELECT month, NULL, 0, gallons, labor_hours, 0 FROM card WHERE miles = 0)
SELECT month, line_id, sum(miles) AS miles, sum(gallons) AS gallons, sum(labor_hours) AS labor_hours, sum(boardings) AS boardings,
  CASE WHEN sum(boardings) <> 0 THEN sum(gallons) / sum(boardings) END AS gallons_per_boarding
FROM shares GROUP BY ALL
