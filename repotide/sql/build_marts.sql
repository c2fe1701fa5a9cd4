-- Row counts of the four marts, which keep every raw row.
SELECT 'dim_users' AS mart_name, count(*) AS n_rows FROM raw_users
UNION ALL SELECT 'dim_repos', count(*) FROM raw_repos
UNION ALL SELECT 'fact_commits', count(*) FROM raw_commits
UNION ALL SELECT 'fact_issues', count(*) FROM raw_issues
