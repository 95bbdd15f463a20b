-- Pairs of versions of one point, line or vehicle whose validity ranges share a day.
WITH v AS (
  SELECT DISTINCT 'point' AS kind, point_id AS id, valid_from, valid_until, point_name AS p1, CAST(gps_latitude AS VARCHAR) AS p2, CAST(gps_longitude AS VARCHAR) AS p3 FROM network_points
  UNION
  SELECT DISTINCT kind, object_id, valid_from, valid_until, short_name, NULL, NULL FROM network_names)
SELECT a.kind, a.id, a.valid_from AS first_from, a.valid_until AS first_until, b.valid_from AS second_from, b.valid_until AS second_until,
  CAST(date_diff('day', greatest(a.valid_from, b.valid_from), least(a.valid_until, b.valid_until)) + 1 AS INTEGER) AS overlap_days
FROM v a JOIN v b ON a.kind = b.kind AND a.id = b.id
  AND (a.valid_from, a.valid_until, a.p1, a.p2, a.p3) < (b.valid_from, b.valid_until, b.p1, b.p2, b.p3)
  AND a.valid_from <= b.valid_until AND b.valid_from <= a.valid_until
