-- Repos with at least one stored row whose has_issues is true.
SELECT DISTINCT repo_id FROM raw_repos WHERE has_issues
