-- NULL rows for each declared not-null check on the marts.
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
