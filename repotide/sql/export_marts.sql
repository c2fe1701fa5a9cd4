-- The parts of an export: dimensions whole, facts by UTC month.
SELECT 'dim_users' AS mart_name, CAST(NULL AS DATE) AS month, count(*) AS n_rows, count(DISTINCT user_id) AS n_keys,
       max(CAST(updated_at AS TIMESTAMPTZ)) AS last_at
FROM raw_users HAVING count(*) > 0
UNION ALL SELECT 'dim_repos', NULL, count(*), count(DISTINCT repo_id), max(CAST(updated_at AS TIMESTAMPTZ)) FROM raw_repos HAVING count(*) > 0
UNION ALL SELECT 'fact_commits', CAST(date_trunc('month', CAST(git_author_date AS TIMESTAMPTZ)) AS DATE) AS month, count(*),
       count(DISTINCT (repo_id, sha)), max(CAST(git_author_date AS TIMESTAMPTZ))
FROM raw_commits GROUP BY month
UNION ALL SELECT 'fact_issues', CAST(date_trunc('month', CAST(created_at AS TIMESTAMPTZ)) AS DATE) AS month, count(*),
       count(DISTINCT issue_id), max(CAST(updated_at AS TIMESTAMPTZ))
FROM raw_issues GROUP BY month
