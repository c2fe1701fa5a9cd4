-- Landed commits candidates of the commits stage whose key is not stored (null-safe).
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
SELECT run_id, login, repo_name, ordinal, k AS sha FROM (
  SELECT *, TRY_CAST(rj->>'sha' AS VARCHAR) AS k FROM rec WHERE resource = 'commits' AND stage = 'commits'
) cand
WHERE NOT EXISTS (SELECT 1 FROM raw_commits t WHERE t.sha IS NOT DISTINCT FROM cand.k)
