-- Every version of users, repos and issues with its period of validity.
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
seen AS (
  SELECT 'users' AS entity, user_id AS id, CAST(updated_at AS TIMESTAMPTZ) AS changed FROM raw_users
  UNION SELECT 'repos', repo_id, CAST(updated_at AS TIMESTAMPTZ) FROM raw_repos
  UNION SELECT 'issues', issue_id, CAST(updated_at AS TIMESTAMPTZ) FROM raw_issues
  UNION SELECT CASE resource WHEN 'user' THEN 'users' ELSE resource END, TRY_CAST(rj->>'id' AS BIGINT),
               CAST(rj->>'updated_at' AS TIMESTAMPTZ)
  FROM rec WHERE resource IN ('user', 'repos', 'issues')
)
SELECT entity, CAST(id AS VARCHAR) AS record_key, changed AS valid_from,
       lead(changed) OVER (PARTITION BY entity, id ORDER BY changed) AS valid_to,
       CAST(row_number() OVER (PARTITION BY entity, id ORDER BY changed) AS INTEGER) AS version
FROM seen WHERE id IS NOT NULL AND changed IS NOT NULL
