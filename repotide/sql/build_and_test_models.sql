-- The sixteen data tests run after building the staging views and marts.
WITH unique_fail AS (
  SELECT 'dim_users' AS model, 'user_id' AS column_name, count(*) AS failures
  FROM (SELECT user_id FROM raw_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_repos', 'repo_id', count(*)
  FROM (SELECT repo_id FROM raw_repos WHERE repo_id IS NOT NULL GROUP BY repo_id HAVING count(*) > 1)
  UNION ALL SELECT 'fact_issues', 'issue_id', count(*)
  FROM (SELECT issue_id FROM raw_issues WHERE issue_id IS NOT NULL GROUP BY issue_id HAVING count(*) > 1)
), nn AS (
  SELECT 'dim_users' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM raw_users
  UNION ALL SELECT 'dim_users', 'login', count(*) FILTER (WHERE login IS NULL) FROM raw_users
  UNION ALL SELECT 'dim_users', 'user_type', count(*) FILTER (WHERE user_type IS NULL) FROM raw_users
  UNION ALL SELECT 'dim_users', 'site_admin', count(*) FILTER (WHERE site_admin IS NULL) FROM raw_users
  UNION ALL SELECT 'dim_repos', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM raw_repos
  UNION ALL SELECT 'dim_repos', 'repo_name', count(*) FILTER (WHERE repo_name IS NULL) FROM raw_repos
  UNION ALL SELECT 'fact_commits', 'sha', count(*) FILTER (WHERE sha IS NULL) FROM raw_commits
  UNION ALL SELECT 'fact_commits', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM raw_commits
  UNION ALL SELECT 'fact_issues', 'issue_id', count(*) FILTER (WHERE issue_id IS NULL) FROM raw_issues
  UNION ALL SELECT 'fact_issues', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM raw_issues
), rel AS (
  SELECT 'dim_repos' AS model, 'owner_id' AS column_name, count(*) AS failures
  FROM raw_repos WHERE owner_id IS NOT NULL
   AND owner_id NOT IN (SELECT user_id FROM raw_users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'fact_commits', 'repo_id', count(*)
  FROM raw_commits WHERE repo_id IS NOT NULL
   AND repo_id NOT IN (SELECT repo_id FROM raw_repos WHERE repo_id IS NOT NULL)
  UNION ALL SELECT 'fact_issues', 'repo_id', count(*)
  FROM raw_issues WHERE repo_id IS NOT NULL
   AND repo_id NOT IN (SELECT repo_id FROM raw_repos WHERE repo_id IS NOT NULL)
), allc AS (
  SELECT model, column_name, 'unique' AS check_name, failures FROM unique_fail
  UNION ALL SELECT model, column_name, 'not_null', failures FROM nn
  UNION ALL SELECT model, column_name, 'relationships', failures FROM rel
)
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM allc
