-- Requested footage second by second: saved, missing, under way, and the longest gap.
WITH names AS (SELECT DISTINCT request_id, unnest(site_name_list) AS site_name FROM clip_requests),
wanted AS (
  SELECT r.request_id, n.site_name, CAST(c.camera AS INTEGER) AS camera, r.start_time, r.duration
  FROM clip_requests r JOIN names n USING (request_id), (SELECT unnest(range(1, 100)) AS camera) c
  WHERE n.site_name IS NOT NULL AND r.duration > 0 AND r.camera_list[c.camera]),
seconds AS (SELECT request_id, site_name, camera, unnest(range(start_time, start_time + duration)) AS t FROM wanted),
state AS (
  SELECT s.*, coalesce(bool_or(v.status = 'Complete'), false) AS saved, coalesce(bool_or(v.status = 'Pending'), false) AS coming
  FROM seconds s LEFT JOIN video_clips v ON v.site_name = s.site_name AND v.camera = s.camera AND s.t >= v.start_time AND s.t < v.start_time + v.duration
  GROUP BY ALL),
runs AS (SELECT *, count(*) FILTER (WHERE saved) OVER (PARTITION BY request_id, site_name, camera ORDER BY t) AS gap FROM state),
gaps AS (
  SELECT request_id, site_name, camera, gap, count(*) FILTER (WHERE saved) AS covered, count(*) FILTER (WHERE NOT saved) AS missing,
    count(*) FILTER (WHERE NOT saved AND coming) AS pending FROM runs GROUP BY ALL)
SELECT request_id, site_name, camera, CAST(sum(covered) AS BIGINT) AS covered, CAST(sum(missing) AS BIGINT) AS missing,
  CAST(sum(pending) AS BIGINT) AS pending, max(missing) AS longest_gap
FROM gaps GROUP BY ALL
