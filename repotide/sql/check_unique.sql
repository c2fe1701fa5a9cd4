-- Non-NULL key values stored more than once in the three unique-keyed marts.
SELECT 'dim_users' AS model, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS n_rows
FROM raw_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_repos', 'repo_id', CAST(repo_id AS VARCHAR), count(*)
FROM raw_repos WHERE repo_id IS NOT NULL GROUP BY repo_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_issues', 'issue_id', CAST(issue_id AS VARCHAR), count(*)
FROM raw_issues WHERE issue_id IS NOT NULL GROUP BY issue_id HAVING count(*) > 1
