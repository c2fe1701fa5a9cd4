-- First 10 repos per user and 20 commits and issues per repo of initial first pages.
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
)
SELECT run_id, resource, login, CASE WHEN resource <> 'repos' THEN repo_name END AS repo_name, ordinal,
       CASE WHEN resource = 'commits' THEN rj->>'sha' ELSE CAST(TRY_CAST(rj->>'id' AS BIGINT) AS VARCHAR) END
         AS record_key
FROM rec
WHERE stage = 'initial' AND page = 1 AND resource IN ('repos', 'commits', 'issues')
  AND ordinal <= CASE resource WHEN 'repos' THEN 10 ELSE 20 END
