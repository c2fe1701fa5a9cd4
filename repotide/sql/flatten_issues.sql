-- Every landed issue record flattened to the raw issues columns, stamped with the requested repo.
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
       CASE WHEN json_type((r.rj->'url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'url')) = 'VARCHAR' THEN ((r.rj->'url')->>'$') ELSE CAST((r.rj->'url') AS VARCHAR) END AS url,
       CASE WHEN json_type((r.rj->'repository_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'repository_url')) = 'VARCHAR' THEN ((r.rj->'repository_url')->>'$') ELSE CAST((r.rj->'repository_url') AS VARCHAR) END AS repository_url,
       CASE WHEN json_type((r.rj->'labels_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'labels_url')) = 'VARCHAR' THEN ((r.rj->'labels_url')->>'$') ELSE CAST((r.rj->'labels_url') AS VARCHAR) END AS labels_url,
       CASE WHEN json_type((r.rj->'comments_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'comments_url')) = 'VARCHAR' THEN ((r.rj->'comments_url')->>'$') ELSE CAST((r.rj->'comments_url') AS VARCHAR) END AS comments_url,
       CASE WHEN json_type((r.rj->'events_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'events_url')) = 'VARCHAR' THEN ((r.rj->'events_url')->>'$') ELSE CAST((r.rj->'events_url') AS VARCHAR) END AS events_url,
       CASE WHEN json_type((r.rj->'html_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'html_url')) = 'VARCHAR' THEN ((r.rj->'html_url')->>'$') ELSE CAST((r.rj->'html_url') AS VARCHAR) END AS html_url,
       TRY_CAST(((r.rj->'id')->>'$') AS BIGINT) AS issue_id,
       CASE WHEN json_type((r.rj->'node_id')) = 'NULL' THEN NULL WHEN json_type((r.rj->'node_id')) = 'VARCHAR' THEN ((r.rj->'node_id')->>'$') ELSE CAST((r.rj->'node_id') AS VARCHAR) END AS node_id,
       TRY_CAST(((r.rj->'number')->>'$') AS INTEGER) AS issue_number,
       CASE WHEN json_type((r.rj->'title')) = 'NULL' THEN NULL WHEN json_type((r.rj->'title')) = 'VARCHAR' THEN ((r.rj->'title')->>'$') ELSE CAST((r.rj->'title') AS VARCHAR) END AS title,
       CASE WHEN (r.rj->'labels') IS NULL OR json_type((r.rj->'labels')) = 'NULL' OR CAST((r.rj->'labels') AS VARCHAR) IN ('{}', '[]') THEN '[]' ELSE CAST((r.rj->'labels') AS VARCHAR) END AS labels_json,
       CASE WHEN json_type((r.rj->'state')) = 'NULL' THEN NULL WHEN json_type((r.rj->'state')) = 'VARCHAR' THEN ((r.rj->'state')->>'$') ELSE CAST((r.rj->'state') AS VARCHAR) END AS issue_state,
       TRY_CAST(((r.rj->'locked')->>'$') AS BOOLEAN) AS issue_locked,
       CASE WHEN (r.rj->'assignees') IS NULL OR json_type((r.rj->'assignees')) = 'NULL' OR CAST((r.rj->'assignees') AS VARCHAR) IN ('{}', '[]') THEN '[]' ELSE CAST((r.rj->'assignees') AS VARCHAR) END AS assignees_json,
       CASE WHEN (r.rj->'milestone') IS NULL OR json_type((r.rj->'milestone')) = 'NULL' OR CAST((r.rj->'milestone') AS VARCHAR) IN ('{}', '[]') THEN '[]' ELSE CAST((r.rj->'milestone') AS VARCHAR) END AS milestone_json,
       TRY_CAST(((r.rj->'comments')->>'$') AS INTEGER) AS issue_comments,
       CASE WHEN json_type((r.rj->'created_at')) = 'NULL' THEN NULL WHEN json_type((r.rj->'created_at')) = 'VARCHAR' THEN ((r.rj->'created_at')->>'$') ELSE CAST((r.rj->'created_at') AS VARCHAR) END AS created_at,
       CASE WHEN json_type((r.rj->'updated_at')) = 'NULL' THEN NULL WHEN json_type((r.rj->'updated_at')) = 'VARCHAR' THEN ((r.rj->'updated_at')->>'$') ELSE CAST((r.rj->'updated_at') AS VARCHAR) END AS updated_at,
       CASE WHEN json_type((r.rj->'closed_at')) = 'NULL' THEN NULL WHEN json_type((r.rj->'closed_at')) = 'VARCHAR' THEN ((r.rj->'closed_at')->>'$') ELSE CAST((r.rj->'closed_at') AS VARCHAR) END AS closed_at,
       CASE WHEN json_type((r.rj->'author_association')) = 'NULL' THEN NULL WHEN json_type((r.rj->'author_association')) = 'VARCHAR' THEN ((r.rj->'author_association')->>'$') ELSE CAST((r.rj->'author_association') AS VARCHAR) END AS author_association,
       CASE WHEN json_type((r.rj->'active_lock_reason')) = 'NULL' THEN NULL WHEN json_type((r.rj->'active_lock_reason')) = 'VARCHAR' THEN ((r.rj->'active_lock_reason')->>'$') ELSE CAST((r.rj->'active_lock_reason') AS VARCHAR) END AS active_lock_reason,
       CASE WHEN json_type((r.rj->'body')) = 'NULL' THEN NULL WHEN json_type((r.rj->'body')) = 'VARCHAR' THEN ((r.rj->'body')->>'$') ELSE CAST((r.rj->'body') AS VARCHAR) END AS body,
       CASE WHEN json_type((r.rj->'timeline_url')) = 'NULL' THEN NULL WHEN json_type((r.rj->'timeline_url')) = 'VARCHAR' THEN ((r.rj->'timeline_url')->>'$') ELSE CAST((r.rj->'timeline_url') AS VARCHAR) END AS timeline_url,
       CASE WHEN json_type((r.rj->'performed_via_github_app')) = 'NULL' THEN NULL WHEN json_type((r.rj->'performed_via_github_app')) = 'VARCHAR' THEN ((r.rj->'performed_via_github_app')->>'$') ELSE CAST((r.rj->'performed_via_github_app') AS VARCHAR) END AS performed_via_github_app,
       CASE WHEN json_type((r.rj->'state_reason')) = 'NULL' THEN NULL WHEN json_type((r.rj->'state_reason')) = 'VARCHAR' THEN ((r.rj->'state_reason')->>'$') ELSE CAST((r.rj->'state_reason') AS VARCHAR) END AS state_reason,
       TRY_CAST(((r.rj->'user'->'id')->>'$') AS BIGINT) AS user_id,
       l.repo_id AS repo_id,
       TRY_CAST(((r.rj->'sub_issues_summary'->'total')->>'$') AS INTEGER) AS sub_issues_summary_total,
       TRY_CAST(((r.rj->'sub_issues_summary'->'completed')->>'$') AS INTEGER) AS sub_issues_summary_completed,
       TRY_CAST(((r.rj->'sub_issues_summary'->'percent_completed')->>'$') AS INTEGER) AS sub_issues_summary_percent_completed,
       TRY_CAST(((r.rj->'issue_dependencies_summary'->'blocked_by')->>'$') AS INTEGER) AS issue_dependencies_summary_blocked_by,
       TRY_CAST(((r.rj->'issue_dependencies_summary'->'total_blocked_by')->>'$') AS INTEGER) AS issue_dependencies_summary_total_blocked_by,
       TRY_CAST(((r.rj->'issue_dependencies_summary'->'blocking')->>'$') AS INTEGER) AS issue_dependencies_summary_blocking,
       TRY_CAST(((r.rj->'issue_dependencies_summary'->'total_blocking')->>'$') AS INTEGER) AS issue_dependencies_summary_total_blocking,
       TRY_CAST(((r.rj->'reactions'->'total_count')->>'$') AS INTEGER) AS reaction_total_count,
       TRY_CAST(((r.rj->'reactions'->'+1')->>'$') AS INTEGER) AS reaction_plus,
       TRY_CAST(((r.rj->'reactions'->'-1')->>'$') AS INTEGER) AS reaction_minus,
       TRY_CAST(((r.rj->'reactions'->'laugh')->>'$') AS INTEGER) AS reaction_laugh,
       TRY_CAST(((r.rj->'reactions'->'hooray')->>'$') AS INTEGER) AS reaction_hooray,
       TRY_CAST(((r.rj->'reactions'->'confused')->>'$') AS INTEGER) AS reaction_confused,
       TRY_CAST(((r.rj->'reactions'->'heart')->>'$') AS INTEGER) AS reaction_heart,
       TRY_CAST(((r.rj->'reactions'->'rocket')->>'$') AS INTEGER) AS reaction_rocket,
       TRY_CAST(((r.rj->'reactions'->'eyes')->>'$') AS INTEGER) AS reaction_eyes,
       TRY_CAST(((r.rj->'assignee'->'id')->>'$') AS BIGINT) AS assignee_id,
       CASE WHEN json_type((r.rj->'assignee'->'login')) = 'NULL' THEN NULL WHEN json_type((r.rj->'assignee'->'login')) = 'VARCHAR' THEN ((r.rj->'assignee'->'login')->>'$') ELSE CAST((r.rj->'assignee'->'login') AS VARCHAR) END AS assignee_login,
       CASE WHEN json_type((r.rj->'assignee'->'type')) = 'NULL' THEN NULL WHEN json_type((r.rj->'assignee'->'type')) = 'VARCHAR' THEN ((r.rj->'assignee'->'type')->>'$') ELSE CAST((r.rj->'assignee'->'type') AS VARCHAR) END AS assignee_type,
       TRY_CAST(((r.rj->'assignee'->'site_admin')->>'$') AS BOOLEAN) AS assignee_site_admin,
       TRY_CAST(((r.rj->'closed_by'->'id')->>'$') AS BIGINT) AS closed_by_id,
       CASE WHEN json_type((r.rj->'closed_by'->'login')) = 'NULL' THEN NULL WHEN json_type((r.rj->'closed_by'->'login')) = 'VARCHAR' THEN ((r.rj->'closed_by'->'login')->>'$') ELSE CAST((r.rj->'closed_by'->'login') AS VARCHAR) END AS closed_by_login,
       CASE WHEN json_type((r.rj->'closed_by'->'type')) = 'NULL' THEN NULL WHEN json_type((r.rj->'closed_by'->'type')) = 'VARCHAR' THEN ((r.rj->'closed_by'->'type')->>'$') ELSE CAST((r.rj->'closed_by'->'type') AS VARCHAR) END AS closed_by_type,
       TRY_CAST(((r.rj->'closed_by'->'site_admin')->>'$') AS BOOLEAN) AS closed_by_site_admin
FROM rec r LEFT JOIN lookup l ON l.full_name = r.login || '/' || r.repo_name
WHERE r.resource = 'issues'
