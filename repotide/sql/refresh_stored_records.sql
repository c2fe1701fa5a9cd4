-- The newest version of every stored user, repo and issue; at equal instants a stored row counts as the current one.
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
  SELECT 'users' AS entity, user_id AS id, CAST(updated_at AS TIMESTAMPTZ) AS changed, true AS stored FROM raw_users
  UNION ALL SELECT 'repos', repo_id, CAST(updated_at AS TIMESTAMPTZ), true FROM raw_repos
  UNION ALL SELECT 'issues', issue_id, CAST(updated_at AS TIMESTAMPTZ), true FROM raw_issues
  UNION ALL SELECT CASE resource WHEN 'user' THEN 'users' ELSE resource END, TRY_CAST(rj->>'id' AS BIGINT),
                   CAST(rj->>'updated_at' AS TIMESTAMPTZ), false
  FROM rec WHERE resource IN ('user', 'repos', 'issues')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity, id ORDER BY changed DESC NULLS LAST, stored DESC) AS place FROM seen
)
SELECT entity, CAST(id AS VARCHAR) AS record_key, max(changed) AS updated_at, count(DISTINCT changed) AS n_versions,
       NOT bool_or(stored AND place = 1) AS refreshed
FROM ranked WHERE id IS NOT NULL GROUP BY entity, id HAVING bool_or(stored)
