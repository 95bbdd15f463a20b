-- Day by day: the latest started version keeps the day; then unbroken runs of days are joined.
WITH v AS (
  SELECT 'point' AS kind, point_id AS id, valid_from, valid_until, point_name AS name FROM network_points
  UNION SELECT kind, object_id, valid_from, valid_until, short_name FROM network_names),
d AS (SELECT kind, id, CAST(unnest(generate_series(valid_from, valid_until, INTERVAL 1 DAY)) AS DATE) AS day,
        {'f': valid_from, 'u': valid_until, 'n': name} AS version FROM v WHERE valid_from <= valid_until),
k AS (SELECT kind, id, day, max(version) AS version FROM d GROUP BY ALL),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY kind, id, version ORDER BY day) AS INTEGER) AS run FROM k)
SELECT kind, id, min(day) AS valid_from, max(day) AS valid_until, version.f AS version_from, version.n AS name
FROM r GROUP BY kind, id, version, run
