-- Commit rows per repo, duplicates and shared shas included.
SELECT repo_id, count(*) AS total_commits
FROM raw_commits
GROUP BY repo_id
