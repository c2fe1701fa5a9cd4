-- Commit and issue records stamped with the repo whose full name is login/repo_name.
WITH d AS (SELECT DISTINCT * FROM api_responses),
c AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM d),
ok AS (
  SELECT * FROM c
  WHERE status = 200 AND ((resource = 'user' AND json_type(js) = 'OBJECT')
     OR (resource <> 'user' AND json_type(js) = 'ARRAY' AND json_array_length(js) > 0))
),
rec AS (
  SELECT run_id, stage, resource, login, repo_name, page, per_page, fetched_at, landed_at,
         CAST(CASE WHEN resource = 'user' THEN 1 ELSE (page - 1) * per_page + i + 1 END AS INTEGER) AS ordinal,
         CASE WHEN resource = 'user' THEN CAST(js AS JSON) ELSE json_extract(js, '$[' || i || ']') END AS rj
  FROM (SELECT *, unnest(range(CAST(CASE WHEN resource = 'user' THEN 1 ELSE json_array_length(js) END AS BIGINT))) AS i FROM ok)
),
lookup AS (
  SELECT full_name, min(repo_id) AS repo_id FROM (
    SELECT full_name, repo_id FROM raw_repos
    UNION ALL
    SELECT rj->>'full_name', TRY_CAST(rj->>'id' AS BIGINT) FROM rec WHERE resource = 'repos'
  ) WHERE full_name IS NOT NULL AND repo_id IS NOT NULL GROUP BY full_name
)
SELECT r.run_id, r.stage, r.resource, r.login, r.repo_name, r.ordinal, l.repo_id,
       CASE WHEN r.resource = 'commits' THEN r.rj->>'sha' ELSE CAST(TRY_CAST(r.rj->>'id' AS BIGINT) AS VARCHAR) END
         AS record_key
FROM rec r JOIN lookup l ON l.full_name = r.login || '/' || r.repo_name
WHERE r.resource IN ('commits', 'issues')
