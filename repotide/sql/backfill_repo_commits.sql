-- Landed commits that a stored repo lacks, and whether another repo has them.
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
listed AS (
  SELECT DISTINCT r.repo_id, c.rj->>'sha' AS sha
  FROM raw_repos r JOIN raw_users u ON u.user_id = r.owner_id
  JOIN rec c ON c.resource = 'commits' AND c.login = u.login AND c.repo_name = r.repo_name
)
SELECT repo_id, sha, sha IN (SELECT sha FROM raw_commits) AS stored_elsewhere
FROM listed l
WHERE sha IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_commits s WHERE s.repo_id = l.repo_id AND s.sha = l.sha)
