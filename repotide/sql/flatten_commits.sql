-- Every landed commit record flattened to the raw commits columns, stamped with the requested repo.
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
SELECT r.run_id, r.stage, r.login, r.repo_name, r.ordinal,
       CASE WHEN json_type((r.rj->'sha')) = 'NULL' THEN NULL WHEN json_type((r.rj->'sha')) = 'VARCHAR' THEN ((r.rj->'sha')->>'$') ELSE CAST((r.rj->'sha') AS VARCHAR) END AS sha,
       CASE WHEN json_type((r.rj->'node_id')) = 'NULL' THEN NULL WHEN json_type((r.rj->'node_id')) = 'VARCHAR' THEN ((r.rj->'node_id')->>'$') ELSE CAST((r.rj->'node_id') AS VARCHAR) END AS node_id,
       CASE WHEN json_type((r.rj->'url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'url')) = 'VARCHAR' THEN ((r.rj->'url')->>'$') ELSE CAST((r.rj->'url') AS VARCHAR) END AS url,
       CASE WHEN json_type((r.rj->'html_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'html_url')) = 'VARCHAR' THEN ((r.rj->'html_url')->>'$') ELSE CAST((r.rj->'html_url') AS VARCHAR) END AS html_url,
       CASE WHEN json_type((r.rj->'comments_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'comments_url')) = 'VARCHAR' THEN ((r.rj->'comments_url')->>'$') ELSE CAST((r.rj->'comments_url') AS VARCHAR) END AS comments_url,
       l.repo_id AS repo_id,
       CASE WHEN json_type((r.rj->'commit'->'message')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'message')) = 'VARCHAR' THEN ((r.rj->'commit'->'message')->>'$') ELSE CAST((r.rj->'commit'->'message') AS VARCHAR) END AS repo_message,
       TRY_CAST(((r.rj->'commit'->'comment_count')->>'$') AS INTEGER) AS comment_count,
       CASE WHEN json_type((r.rj->'commit'->'author'->'name')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'author'->'name')) = 'VARCHAR' THEN ((r.rj->'commit'->'author'->'name')->>'$') ELSE CAST((r.rj->'commit'->'author'->'name') AS VARCHAR) END AS git_author_name,
       CASE WHEN json_type((r.rj->'commit'->'author'->'email')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'author'->'email')) = 'VARCHAR' THEN ((r.rj->'commit'->'author'->'email')->>'$') ELSE CAST((r.rj->'commit'->'author'->'email') AS VARCHAR) END AS git_author_email,
       CASE WHEN json_type((r.rj->'commit'->'author'->'date')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'author'->'date')) = 'VARCHAR' THEN ((r.rj->'commit'->'author'->'date')->>'$') ELSE CAST((r.rj->'commit'->'author'->'date') AS VARCHAR) END AS git_author_date,
       CASE WHEN json_type((r.rj->'commit'->'committer'->'name')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'committer'->'name')) = 'VARCHAR' THEN ((r.rj->'commit'->'committer'->'name')->>'$') ELSE CAST((r.rj->'commit'->'committer'->'name') AS VARCHAR) END AS git_committer_name,
       CASE WHEN json_type((r.rj->'commit'->'committer'->'email')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'committer'->'email')) = 'VARCHAR' THEN ((r.rj->'commit'->'committer'->'email')->>'$') ELSE CAST((r.rj->'commit'->'committer'->'email') AS VARCHAR) END AS git_committer_email,
       CASE WHEN json_type((r.rj->'commit'->'committer'->'date')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'committer'->'date')) = 'VARCHAR' THEN ((r.rj->'commit'->'committer'->'date')->>'$') ELSE CAST((r.rj->'commit'->'committer'->'date') AS VARCHAR) END AS git_committer_date,
       CASE WHEN json_type((r.rj->'author'->'login')) = 'NULL' THEN NULL WHEN json_type((r.rj->'author'->'login')) = 'VARCHAR' THEN ((r.rj->'author'->'login')->>'$') ELSE CAST((r.rj->'author'->'login') AS VARCHAR) END AS author_login,
       TRY_CAST(((r.rj->'author'->'id')->>'$') AS BIGINT) AS author_id,
       CASE WHEN json_type((r.rj->'author'->'type')) = 'NULL' THEN NULL WHEN json_type((r.rj->'author'->'type')) = 'VARCHAR' THEN ((r.rj->'author'->'type')->>'$') ELSE CAST((r.rj->'author'->'type') AS VARCHAR) END AS author_type,
       TRY_CAST(((r.rj->'author'->'site_admin')->>'$') AS BOOLEAN) AS author_site_admin,
       CASE WHEN json_type((r.rj->'author'->'user_view_type')) = 'NULL' THEN NULL WHEN json_type((r.rj->'author'->'user_view_type')) = 'VARCHAR' THEN ((r.rj->'author'->'user_view_type')->>'$') ELSE CAST((r.rj->'author'->'user_view_type') AS VARCHAR) END AS author_user_view_type,
       CASE WHEN json_type((r.rj->'committer'->'login')) = 'NULL' THEN NULL WHEN json_type((r.rj->'committer'->'login')) = 'VARCHAR' THEN ((r.rj->'committer'->'login')->>'$') ELSE CAST((r.rj->'committer'->'login') AS VARCHAR) END AS committer_login,
       TRY_CAST(((r.rj->'committer'->'id')->>'$') AS BIGINT) AS committer_id,
       CASE WHEN json_type((r.rj->'committer'->'type')) = 'NULL' THEN NULL WHEN json_type((r.rj->'committer'->'type')) = 'VARCHAR' THEN ((r.rj->'committer'->'type')->>'$') ELSE CAST((r.rj->'committer'->'type') AS VARCHAR) END AS committer_type,
       TRY_CAST(((r.rj->'committer'->'site_admin')->>'$') AS BOOLEAN) AS committer_site_admin,
       CASE WHEN json_type((r.rj->'committer'->'user_view_type')) = 'NULL' THEN NULL WHEN json_type((r.rj->'committer'->'user_view_type')) = 'VARCHAR' THEN ((r.rj->'committer'->'user_view_type')->>'$') ELSE CAST((r.rj->'committer'->'user_view_type') AS VARCHAR) END AS committer_user_view_type,
       CASE WHEN json_type((r.rj->'commit'->'tree'->'sha')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'tree'->'sha')) = 'VARCHAR' THEN ((r.rj->'commit'->'tree'->'sha')->>'$') ELSE CAST((r.rj->'commit'->'tree'->'sha') AS VARCHAR) END AS tree_sha,
       CASE WHEN json_type((r.rj->'commit'->'tree'->'url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'tree'->'url')) = 'VARCHAR' THEN ((r.rj->'commit'->'tree'->'url')->>'$') ELSE CAST((r.rj->'commit'->'tree'->'url') AS VARCHAR) END AS tree_url,
       TRY_CAST(((r.rj->'commit'->'verification'->'verified')->>'$') AS BOOLEAN) AS verified,
       CASE WHEN json_type((r.rj->'commit'->'verification'->'reason')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'verification'->'reason')) = 'VARCHAR' THEN ((r.rj->'commit'->'verification'->'reason')->>'$') ELSE CAST((r.rj->'commit'->'verification'->'reason') AS VARCHAR) END AS verification_reason,
       CASE WHEN json_type((r.rj->'commit'->'verification'->'signature')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'verification'->'signature')) = 'VARCHAR' THEN ((r.rj->'commit'->'verification'->'signature')->>'$') ELSE CAST((r.rj->'commit'->'verification'->'signature') AS VARCHAR) END AS verification_signature,
       CASE WHEN json_type((r.rj->'commit'->'verification'->'payload')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'verification'->'payload')) = 'VARCHAR' THEN ((r.rj->'commit'->'verification'->'payload')->>'$') ELSE CAST((r.rj->'commit'->'verification'->'payload') AS VARCHAR) END AS verification_payload,
       CASE WHEN json_type((r.rj->'commit'->'verification'->'verified_at')) = 'NULL' THEN NULL WHEN json_type((r.rj->'commit'->'verification'->'verified_at')) = 'VARCHAR' THEN ((r.rj->'commit'->'verification'->'verified_at')->>'$') ELSE CAST((r.rj->'commit'->'verification'->'verified_at') AS VARCHAR) END AS verified_at,
       coalesce(json_extract_string(r.rj, '$.parents[*].sha'), CAST([] AS VARCHAR[])) AS parent_shas
FROM rec r LEFT JOIN lookup l ON l.full_name = r.login || '/' || r.repo_name
WHERE r.resource = 'commits'
