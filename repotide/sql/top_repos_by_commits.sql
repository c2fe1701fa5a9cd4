-- The ten repos with the most commit rows, ties by smaller repo_id.
SELECT CAST(row_number() OVER (ORDER BY total_commits DESC, repo_id) AS INTEGER) AS rank, repo_id, total_commits
FROM (SELECT repo_id, count(*) AS total_commits FROM raw_commits GROUP BY repo_id)
ORDER BY total_commits DESC, repo_id
LIMIT 10
