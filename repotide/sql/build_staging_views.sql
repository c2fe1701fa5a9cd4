-- Row counts of the four staging views, which keep every raw row.
SELECT 'stg_users' AS view_name, count(*) AS n_rows FROM raw_users
UNION ALL SELECT 'stg_repos', count(*) FROM raw_repos
UNION ALL SELECT 'stg_commits', count(*) FROM raw_commits
UNION ALL SELECT 'stg_issues', count(*) FROM raw_issues
