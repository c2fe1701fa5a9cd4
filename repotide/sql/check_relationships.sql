-- Non-NULL child keys with no parent row, with the child rows holding each.
SELECT 'dim_repos' AS model, 'owner_id' AS column_name, owner_id AS value, count(*) AS n_rows
FROM raw_repos WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM raw_users WHERE user_id IS NOT NULL)
GROUP BY owner_id
UNION ALL
SELECT 'fact_commits', 'repo_id', repo_id, count(*)
FROM raw_commits WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM raw_repos WHERE repo_id IS NOT NULL)
GROUP BY repo_id
UNION ALL
SELECT 'fact_issues', 'repo_id', repo_id, count(*)
FROM raw_issues WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM raw_repos WHERE repo_id IS NOT NULL)
GROUP BY repo_id
