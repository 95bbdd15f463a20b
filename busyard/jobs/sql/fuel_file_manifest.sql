-- Per landed copy: records, quarantined, void, kept, and whether the copy was processed.
WITH h AS (SELECT file_name, landed_at, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN f LIKE '"%' AND f LIKE '%"' AND length(f) >= 2 THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS header FROM fuel_ticket_lines WHERE line_no = 2),
b AS (SELECT file_name, landed_at, line_no, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN f LIKE '"%' AND f LIKE '%"' AND length(f) >= 2 THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields FROM fuel_ticket_lines WHERE line_no > 2 AND trim(line) <> ''),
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
copies AS (SELECT file_name, landed_at, landed_at = min(landed_at) OVER (PARTITION BY file_name) AS processed
           FROM (SELECT DISTINCT file_name, landed_at FROM fuel_ticket_lines) d),
cnt AS (
  SELECT file_name, landed_at, count(*) AS records,
    count(*) FILTER (WHERE malformed OR pump_time IS NULL) AS quarantined,
    count(*) FILTER (WHERE NOT (malformed OR pump_time IS NULL)
      AND (coalesce(CAST(fuel_text AS DOUBLE) = 0, false) OR coalesce(CAST(vehicle_text AS BIGINT) = 0, false))) AS void
  FROM q GROUP BY file_name, landed_at)
SELECT c.file_name, c.landed_at, c.processed, coalesce(n.records, 0) AS records, coalesce(n.quarantined, 0) AS quarantined,
  coalesce(n.void, 0) AS void, coalesce(n.records, 0) - coalesce(n.quarantined, 0) - coalesce(n.void, 0) AS kept
FROM copies c LEFT JOIN cnt n USING (file_name, landed_at)
