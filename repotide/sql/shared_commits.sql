-- Shas stored under two or more distinct repos, with the number of repos and the smallest one.
SELECT sha, count(DISTINCT repo_id) AS n_repos, min(repo_id) AS first_repo_id
FROM raw_commits
GROUP BY sha
HAVING count(DISTINCT repo_id) >= 2
