-- Per top-up listing, the ok pages read before the first bad or missing page, within the cap.
WITH d AS (SELECT DISTINCT * FROM api_responses),
c AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM d),
cl AS (
  SELECT *, CASE WHEN json_type(js) = 'ARRAY' THEN json_array_length(js) END AS len,
         CASE WHEN status IN (404, 409, 451) THEN 'empty'
              WHEN status = 200 AND json_type(js) = 'ARRAY' AND json_array_length(js) = 0 THEN 'empty'
              WHEN status = 200 AND resource = 'user' AND json_type(js) = 'OBJECT' THEN 'ok'
              WHEN status = 200 AND resource <> 'user' AND json_type(js) = 'ARRAY' AND json_array_length(js) > 0 THEN 'ok'
              ELSE 'error' END AS outcome
  FROM c
),
bp AS (
  SELECT *, min(CASE WHEN outcome <> 'ok' THEN page END) OVER w AS stop FROM cl
  WHERE resource IN ('repos', 'commits', 'issues') AND stage IN ('repos', 'commits', 'issues') AND page <= CASE resource WHEN 'repos' THEN 5 WHEN 'commits' THEN 5 WHEN 'issues' THEN 3 END
  WINDOW w AS (PARTITION BY run_id, stage, resource, login, repo_name)
),
rd AS (
  SELECT *, dense_rank() OVER (PARTITION BY run_id, stage, resource, login, repo_name ORDER BY page) AS okrank
  FROM bp WHERE outcome = 'ok'
),
read_pages AS (SELECT * FROM rd WHERE okrank = page AND (stop IS NULL OR page < stop))
SELECT run_id, stage, resource, login, repo_name, page, CAST(len AS INTEGER) AS n_records FROM read_pages
