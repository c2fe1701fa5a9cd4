-- What becomes of each raw row when marts must pass all data tests.
WITH u AS (
  SELECT *, CASE WHEN user_id IS NULL OR login IS NULL OR user_type IS NULL OR site_admin IS NULL THEN 'null' END AS fault FROM raw_users
),
r AS (
  SELECT *, CASE WHEN repo_id IS NULL OR repo_name IS NULL THEN 'null'
                 WHEN owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM u WHERE fault IS NULL) THEN 'orphan' END AS fault
  FROM raw_repos
),
kept AS (SELECT DISTINCT repo_id FROM r WHERE fault IS NULL),
c AS (
  SELECT *, CASE WHEN sha IS NULL OR repo_id IS NULL THEN 'null' WHEN repo_id NOT IN (SELECT repo_id FROM kept) THEN 'orphan' END AS fault
  FROM raw_commits
),
i AS (
  SELECT *, CASE WHEN issue_id IS NULL OR repo_id IS NULL THEN 'null' WHEN repo_id NOT IN (SELECT repo_id FROM kept) THEN 'orphan' END AS fault
  FROM raw_issues
),
judged AS (
  SELECT 'dim_users' AS mart_name, CAST(user_id AS VARCHAR) AS record_key, CAST(NULL AS BIGINT) AS repo_id, fault FROM u
  UNION ALL SELECT 'dim_repos', CAST(repo_id AS VARCHAR), NULL, fault FROM r
  UNION ALL SELECT 'fact_commits', sha, repo_id, fault FROM c
  UNION ALL SELECT 'fact_issues', CAST(issue_id AS VARCHAR), NULL, fault FROM i
),
counted AS (SELECT mart_name, record_key, repo_id, fault, count(*) AS n FROM judged GROUP BY ALL)
SELECT mart_name, record_key, repo_id, coalesce(fault, 'kept') AS outcome, CASE WHEN fault IS NULL THEN 1 ELSE n END AS n_rows FROM counted
UNION ALL SELECT mart_name, record_key, repo_id, 'surplus', n - 1 FROM counted WHERE fault IS NULL AND n > 1
