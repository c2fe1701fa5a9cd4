-- Per owner and repo language: distinct repos and their commit rows.
WITH repos AS (
  SELECT repo_id, min(owner_id) AS owner_id, min(repo_language) AS repo_language
  FROM raw_repos WHERE repo_id IS NOT NULL GROUP BY repo_id
), commits AS (
  SELECT repo_id, count(*) AS n FROM raw_commits GROUP BY repo_id
)
SELECT r.owner_id, r.repo_language, count(*) AS n_repos, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS total_commits
FROM repos r LEFT JOIN commits c ON c.repo_id = r.repo_id
WHERE r.owner_id IS NOT NULL
GROUP BY r.owner_id, r.repo_language
