-- Rows of the four marts for each record; every raw row gives one.
SELECT 'dim_users' AS mart_name, CAST(user_id AS VARCHAR) AS record_key, CAST(NULL AS BIGINT) AS repo_id, count(*) AS n_rows
FROM raw_users GROUP BY user_id
UNION ALL SELECT 'dim_repos', CAST(repo_id AS VARCHAR), repo_id, count(*) FROM raw_repos GROUP BY repo_id
UNION ALL SELECT 'fact_commits', sha, repo_id, count(*) FROM raw_commits GROUP BY sha, repo_id
UNION ALL SELECT 'fact_issues', CAST(issue_id AS VARCHAR), repo_id, count(*) FROM raw_issues GROUP BY issue_id, repo_id
