-- Largest number of stored commit rows of one repo; NULL on an empty table.
SELECT max(n) AS max_commits FROM (SELECT repo_id, count(*) AS n FROM raw_commits GROUP BY repo_id)
