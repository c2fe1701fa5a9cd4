-- Parents whose top-up read its last allowed page with fewer new records than the quota before it.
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
  WHERE resource IN ('repos', 'issues') AND stage = resource AND page <= CASE resource WHEN 'repos' THEN 5 WHEN 'commits' THEN 5 WHEN 'issues' THEN 3 END
  WINDOW w AS (PARTITION BY run_id, stage, resource, login, repo_name)
),
rd AS (
  SELECT *, dense_rank() OVER (PARTITION BY run_id, stage, resource, login, repo_name ORDER BY page) AS okrank
  FROM bp WHERE outcome = 'ok'
),
read_pages AS (SELECT * FROM rd WHERE okrank = page AND (stop IS NULL OR page < stop)),
capped AS (
  SELECT *, CASE resource WHEN 'repos' THEN 5 ELSE 3 END AS cap, CASE resource WHEN 'repos' THEN 5 ELSE 10 END AS num
  FROM read_pages
),
at_cap AS (SELECT DISTINCT run_id, resource, login, repo_name, num FROM capped WHERE page = cap),
recs AS (
  SELECT run_id, resource, login, repo_name, TRY_CAST(json_extract(js, '$[' || i || ']')->>'id' AS BIGINT) AS k
  FROM (SELECT *, unnest(range(CAST(json_array_length(js) AS BIGINT))) AS i FROM capped WHERE page < cap)
),
fresh AS (
  SELECT * FROM recs c
  WHERE (resource = 'repos' AND NOT EXISTS (SELECT 1 FROM raw_repos t WHERE t.repo_id IS NOT DISTINCT FROM c.k))
     OR (resource = 'issues' AND NOT EXISTS (SELECT 1 FROM raw_issues t WHERE t.issue_id IS NOT DISTINCT FROM c.k))
),
counts AS (SELECT run_id, resource, login, repo_name, count(DISTINCT k) AS n FROM fresh GROUP BY ALL)
SELECT a.run_id, a.resource, a.login, CASE WHEN a.resource = 'issues' THEN a.repo_name END AS repo_name
FROM at_cap a
LEFT JOIN counts c ON c.run_id = a.run_id AND c.resource = a.resource AND c.login IS NOT DISTINCT FROM a.login
                  AND c.repo_name IS NOT DISTINCT FROM a.repo_name
WHERE coalesce(c.n, 0) < a.num
