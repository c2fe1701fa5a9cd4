-- The first request of every listing that a load cycle reads.
WITH named AS (
  SELECT DISTINCT u.login, r.repo_name, r.has_issues FROM raw_repos r JOIN raw_users u ON u.user_id = r.owner_id
)
SELECT 'initial' AS stage, 'user_list' AS resource, NULL AS login, NULL AS repo_name, 1 AS page, 20 AS per_page,
       coalesce(max(user_id), 0) AS since_user_id
FROM raw_users
UNION ALL SELECT DISTINCT 'repos', 'repos', login, NULL, 1, 20, NULL FROM raw_users
UNION ALL SELECT DISTINCT 'commits', 'commits', login, repo_name, 1, 100, NULL FROM named
UNION ALL SELECT DISTINCT 'issues', 'issues', login, repo_name, 1, 100, NULL FROM named WHERE has_issues
