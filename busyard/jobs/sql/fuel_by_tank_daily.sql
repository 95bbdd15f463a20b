-- Daily gallons and tickets per storage tank from cleaned tickets.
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
SELECT CAST(pump_time AS DATE) AS day, tank, count(*) AS tickets, CAST(sum(CAST(fuel AS DECIMAL(24,6))) AS DOUBLE) AS gallons
FROM c GROUP BY 1, 2
